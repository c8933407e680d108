from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions, since task startup dominates these jobs' many small stages."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session")
def sample_labels(sample_folder):
    return pq.read_table(f"{sample_folder}/labels.parquet").to_pandas()
