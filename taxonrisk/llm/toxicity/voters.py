"""Lexicon and regex labelling functions (voters) that either vote "toxic" on a text or abstain.

A lexicon contains terms: whole lowercase words, or stems marked with a trailing ``*``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    isnotnull,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from taxonrisk.llm.core.joins import skew_join
from taxonrisk.llm.toxicity.terms import TermScreen, explode_terms
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import Scratch, create_small_df

# Common abusive vocabulary in English, and the most common insults in German, French and Spanish.
SEED_LEXICONS = {
    "insults": (
        "cretin* dimwit* dumbass* halfwit* idiot* imbecile* "
        "loser losers moron moronic morons stupid"
    ).split(),
    "contempt": "disgusting filth hateful lowlife* pathetic repulsive scum* vile worthless".split(),
    "profanity": "arsehole* asshole* bastard* bitch* bullshit fuck* motherfuck* shit".split(),
    "other_languages": (
        "arschloch dummkopf mistkerl trottel abruti connard crétin salaud "
        "cabrón estúpido gilipollas imbécil"
    ).split(),
}

# Hostile phrases, as case-insensitive RE2 patterns.
SEED_PATTERNS = {
    "name_calling": r"\byou(?: are|'re)? (?:such )?(?:an? )?(?:clown|disgrace|fool|freak|pig)\b",
    "threat": r"\bi(?: will|'ll| am going to|'m gonna) (?:beat|destroy|hurt|kill) you\b",
    "dismissal": r"\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut up)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#@1]t|b[*#@1]tch|a[*$]{2}hole)",
}


@dataclass(frozen=True)
class VoterPanel:
    """A set of voters: one per pattern and two per lexicon (at least one match, at least two).

    ``mined`` names additional lexicons whose terms are mined from the corpus and exist only in a
    DataFrame.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)
    mined: Sequence[str] = ()

    @property
    def voters(self) -> list[str]:
        names = [*self.lexicons, *self.mined]
        lexicon_voters = [
            f"{name}:{suffix}" for name in names for suffix in ("once", "twice")
        ]
        return [*lexicon_voters, *(f"{name}:matched" for name in self.patterns)]

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return (``term``, ``lexicon``) rows for ``lexicons``. Phrases belong in ``patterns``."""
        rows = [(term, name) for name, terms in self.lexicons.items() for term in terms]
        if any(len(term.split()) != 1 for term, _ in rows):
            raise ValueError("each term of a lexicon must be a single word or stem")
        return create_small_df(spark, rows, "term string, lexicon string")


def group_lexicons_by_term(entries: DataFrame) -> DataFrame:
    """Return one row per ``term`` with the ``lexicons`` that contain it, if any."""
    return entries.groupBy("term").agg(collect_set("lexicon").alias("lexicons"))


def compute_votes(
    texts: DataFrame, panel: VoterPanel, terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the panel's ``votes`` and the matching ``terms`` rows (``found``) for each ``key``.

    ``terms`` must be stored, with the columns of :func:`group_lexicons_by_term` if the panel has
    lexicons. Rows with the same key must have the same ``text``; partial aggregation reduces any
    number of them to one row per task.
    """
    screen = TermScreen.of(terms)
    scanned_df = scratch.store(
        texts.select("key", _make_scanner(screen, panel)("text").alias("scan"))
    )
    candidates = scanned_df.select(
        "key", posexplode("scan.suspects").alias("place", "word")
    )
    occurrences = explode_terms(candidates, screen.stem_lengths).drop("word")
    occurrences = scratch.store(occurrences.withColumn("task", spark_partition_id()))
    matches = skew_join(occurrences, terms, "term", by=["key", "task"])
    term_struct = when(isnotnull("term"), struct(*terms.drop("lexicons").columns))

    votes: list[Column] = []
    for name in (*panel.lexicons, *panel.mined):
        position = when(array_contains("lexicons", name), col("place"))
        votes += [
            F.min(position).isNotNull(),
            (F.min(position) < F.max(position)).eqNullSafe(True),
        ]
    votes += [bool_or(col("matched")[i]) for i in range(len(panel.patterns))]
    return (
        stack([scanned_df.select("key", "scan.matched"), matches])
        .groupBy("key")
        .agg(
            array(*votes).alias("votes"),
            sort_array(collect_set(term_struct)).alias("found"),
        )
    )


def _make_scanner(screen: TermScreen, panel: VoterPanel):
    patterns = list(panel.patterns.values())

    @arrow_udf("suspects array<string>, matched array<boolean>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            matched = np.zeros((len(texts), len(patterns)), bool)
            for i, pattern in enumerate(patterns):
                matched[:, i] = pc.match_substring_regex(
                    texts, pattern, ignore_case=True
                )
            columns = [
                screen.suspects(texts),
                pa.array(list(matched), pa.list_(pa.bool_())),
            ]
            yield pa.StructArray.from_arrays(columns, ["suspects", "matched"])

    return scan
