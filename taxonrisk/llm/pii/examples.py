"""Synthetic annotated sentences, for training where real annotated PII cannot be retained.

All values are generated from the templates below and belong to no real person. In a template, ``#``
is a digit, ``^`` an uppercase letter, ``~`` a lowercase letter, ``%`` a hex digit and ``*`` any
alphanumeric. Longer lowercase runs vary in length, so that the trees cannot overfit to length.
"""

import json
import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from taxonrisk.llm.pii.candidates import SPANS_TYPE

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}


@dataclass(frozen=True)
class _ValueTemplates:
    """``evident`` values are PII by default; ``vague`` ones only after a prefix from ``leads``."""

    leads: Sequence[str]
    evident: Sequence[str]
    vague: Sequence[str]


_TEMPLATES_BY_KIND = {
    "email": _ValueTemplates(
        leads=["email: ", "write to ", "my mail is "],
        evident=[
            "~~~.~~~~ [at] ~~~~ [dot] com",
            "~~~~#(at)~~~~~.org",
            "~~~~ at ~~~~ dot net",
        ],
        vague=["~~~~~ at ~~~~~.com"],
    ),
    "ip": _ValueTemplates(
        leads=["ip ", "client address "],
        evident=[
            "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%",
            "fe80::%%%%:%%%",
            "2001:db8::%",
        ],
        vague=[],
    ),
    "card": _ValueTemplates(
        leads=["card ", "card number: ", "my visa is "],
        evident=["4111.1111.1111.1111", "5555 5555 5555 4444", "3782-822463-10005"],
        vague=["#### #### #### ####", "################", "####-####-####-####"],
    ),
    "phone": _ValueTemplates(
        leads=["call ", "Tel: ", "call me on ", "phone number "],
        evident=["(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####"],
        vague=[
            "##########",
            "0## #### ####",
            "###-####",
            "0###/#######",
            "0# ## ## ## ##",
        ],
    ),
    "national_id": _ValueTemplates(
        leads=["SSN: ", "passport no. ", "social security number "],
        evident=["###-##-####"],
        vague=["#########", "### ## ####", "^########", "^^######^"],
    ),
    "bank_account": _ValueTemplates(
        leads=["IBAN ", "account number: ", "pay into account "],
        evident=["^^## #### #### #### #### ##", "^^##^^^^##############"],
        vague=["########", "############"],
    ),
    "birth_date": _ValueTemplates(
        leads=["born on ", "DOB: ", "date of birth "],
        evident=[],
        vague=[
            *("19##-0#-1#", "1#/0#/19##", "#.#.200#"),
            *("1# June 19##", "Oct. 1#th, 200#", "# February 19##", "May #, 19##"),
        ],
    ),
    "address": _ValueTemplates(
        leads=["lives at ", "address: ", "ship to "],
        evident=["### ^~~~~ Street", "## ^~~~ ^~~~~~ Road", "#### ^~~~~~ Ave"],
        vague=["## ^~~~~~ ^~~~~~~", "### ^~~~ ^~~~~"],
    ),
    "name": _ValueTemplates(
        leads=["my name is ", "Name: ", "Names: ", "signed by "],
        evident=["Mr. ^~~~~~", "Dr ^~~~ ^~~~~~~", "Mrs. ^~~~~ ^~~~~"],
        vague=["^~~~ ^~~~~~", "^~~~~~"],
    ),
    "secret": _ValueTemplates(
        leads=[
            "password=",
            'token = "',
            "api_key: ",
            "secret='",
            "password: ",
            "the key is ",
        ],
        evident=[
            "AKIA^^#^^^^#^^^#^^^^",
            "AKIA" + "^" * 16,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
        ],
        vague=[
            "#" + "%" * 17,
            "#" + "%" * 39,
            "#" + "*" * 23,
            "^~~~~##!",
            "~~~~~~#",
            "*****#****",
        ],
    ),
}

_NEUTRAL_PREFIXES = [
    "",
    "and ",
    "see ",
    "it was ",
    "in the ",
    "note: ",
    "value=",
    "Dear ",
]
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "version ",
    "commit ",
    "part number ",
]
_SEPARATORS = [", ", " and ", " or ", "; "]
_ENDINGS = ["", ".", ", and so on", " for now", "\n", " is all"]

# Hard negatives: values that candidate generators match but that are never PII.
_NEGATIVE_TEMPLATES = [
    *(
        "19##-20##",
        "# ### ###",
        "##.######",
        "1#:##:##",
        "###-#-###-#####-#",
        "#.##.###",
    ),
    *("######### people", "########## bytes", "20## ^~~~~ ^~~~~~", "~~~~ at ~~~.^~~~"),
    *(
        "password: required",
        "key: ~~~~~~~",
        "token = ^~~~~~~",
        "https://~~~~.org/~~~~/##/~~~~~~~",
    ),
]

# Values embedded in a longer token, as (prefix, value, kind, suffix).
_EMBEDDED_TEMPLATES = [
    ("~~~~~://~~~~:", "~~~**#", "secret", "@~~~~~:####/~~~"),
    ("redis://:", "~~~~~~~~~", "secret", "@~~~~~"),
    ("~~~~~://~~~~:", "<password>", None, "@~~~~/~~"),
]

# Calibration sentences, also fictional but worded differently from the templates above. PII spans
# are annotated as {kind:value}.
_CALIBRATION_SENTENCES = """
    If the shop is closed, dial {phone:5550100231} or {phone:555-0147} and leave a message.
    The clinic moved, and its new fax is {phone:(202) 555-0175}.
    Parcel 5550100231 left the depot, and ticket 202-555-0175 was closed.
    Her passport, {national_id:X00000123}, expired in the spring.
    The form lists {national_id:000-11-2222} for the elder brother.
    The census counted 412000000 people and 381500000 head of cattle.
    Rent goes to the joint account {bank_account:00001234} on the first.
    Please wire it to {bank_account:XX00 0000 1111 2222 3333 44} by Friday.
    The archive grew to 73400320 bytes after build 20240117.
    The twins were born {birth_date:2 May 1999} in a snowstorm.
    His birthday is {birth_date:04/11/1972}, so plan ahead.
    The bridge opened on 2 May 1999 and was repaired on 04/11/2012.
    We used to live at {address:14 Imaginary Crescent} before the flood.
    Leave the keys at {address:908 Madeup Road} with the neighbour.
    She finished 12 Easy Lessons in a week.
    The lease was signed by {name:Ada Nobody} and {name:Ben Noone}.
    Ask {name:Prof. Example} about the deadline.
    Dear Reader, this chapter is short.
    Charge my amex, {card:0000-111111-22222}, for the rest.
    The serial 0000-1111-2222-3334 is printed under the lid.
    For the newsletter, contact {email:nobody at example.org} instead.
    Send drafts to {email:no.one (at) example (dot) com} only.
    The recipe is online at example.org for free.
    Requests came from {ip:2001:db8:0:1::5} all night.
    The train leaves at 10:45:30 sharp.
    The old password was {secret:madeup99}, so change it.
    Connect with mysql://shop:{secret:notreal}@db1:3306/orders from the office.
    Both model3000 and utf16le are supported, as of checksum 00ff00ff00ff00ff00ff.
"""


def _generate_sentence_templates(
    rng: random.Random,
) -> Iterator[tuple[str, str, str | None]]:
    """Yield (prefix, value template, kind), with kind None if the value is not PII in context."""
    for kind, templates in _TEMPLATES_BY_KIND.items():
        for template in (*templates.evident, *templates.vague):
            is_evident = template in templates.evident
            yield rng.choice(templates.leads), template, kind
            yield rng.choice(_NEUTRAL_PREFIXES), template, kind if is_evident else None
            if not is_evident or "#" in template[:3] and "^" not in template:
                yield rng.choice(_NON_PII_PREFIXES), template, None
    for template in _NEGATIVE_TEMPLATES:
        yield rng.choice(_NEUTRAL_PREFIXES), template, None


def generate_synthetic_examples(
    spark: SparkSession, variations: int = 30, seed: int = 0
) -> DataFrame:
    """Generate about 180 annotated sentences per variation, some containing a list of values."""
    rng = random.Random(seed)

    def render_template(template: str, kind: str | None = None) -> str:
        resized = re.sub(
            "~{3,}", lambda match: "~" * rng.randint(2, len(match[0]) + 2), template
        )
        value = "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in resized
        )
        return f"{{{kind}:{value}}}" if kind else value

    sentences = []
    for _ in range(variations):
        for prefix, template, kind in _generate_sentence_templates(rng):
            quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
            values = [
                render_template(template, kind)
                for _ in range(rng.choice([1, 1, 1, 2, 3]))
            ]
            joined_values = f"{quote}{rng.choice(_SEPARATORS)}{quote}".join(values)
            sentences.append(prefix + joined_values + quote + rng.choice(_ENDINGS))
        for before, template, kind, after in _EMBEDDED_TEMPLATES:
            sentences.append(
                render_template(before)
                + render_template(template, kind)
                + render_template(after)
            )
    return parse_annotated_sentences(spark, sentences)


def load_calibration_examples(spark: SparkSession) -> DataFrame:
    """Load hand-written examples that :func:`generate_synthetic_examples` cannot produce."""
    return parse_annotated_sentences(
        spark, map(str.strip, _CALIBRATION_SENTENCES.strip().splitlines())
    )


def parse_annotated_sentences(
    spark: SparkSession, sentences: Iterable[str]
) -> DataFrame:
    """Parse sentences with ``{kind:value}`` annotations into ``text`` and ``spans`` columns."""
    examples = []
    for sentence in sentences:
        text, *parts = re.split(r"\{([a-z_]+):(.*?)\}", sentence)
        spans = []
        for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + trailing_text
        examples.append({"text": text, "spans": spans})
    examples_array = from_json(
        lit(json.dumps(examples)), f"array<struct<text: string, spans: {SPANS_TYPE}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(examples_array))
