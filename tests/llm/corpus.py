"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ke mi so tu lé ñu ra zo wi pe dö".split()

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = {
    name: "extra"
    for name in "row document key count size score lines spans kept copies shard slot file a.b "
    "_key _ways _metadata bucket piece start draw".split()
}


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"{random_text(rng, 1)}x"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"):
    """Create a DataFrame from the rows, with `CONFLICTING_COLUMNS` appended."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.Table.from_pylist(
        [dict(zip(column_names, row)) | CONFLICTING_COLUMNS for row in rows]
    )
    return spark.createDataFrame(
        table if len(table) else [], f"{schema}, {extra_schema}"
    ).repartition(3)


def write_table(folder, name: str, **columns) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def read_texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
