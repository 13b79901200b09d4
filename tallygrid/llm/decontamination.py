"""Detect benchmark questions in a corpus, even if their numbers, names or units were changed.

Documents and benchmark items are normalised to templates, in which these tokens (*slots*) are
replaced by typed placeholders. Token windows (n-grams) are hashed both verbatim and as templates,
then joined on the hash. Windows that align an item to the same document offset form one match. A
match is kept if any window matches verbatim, or if the item's slot values map one-to-one to the
document's. If an item has so many slots that no single window is distinctive, it is treated as one
template and all of its windows must match.

A fixed-size bitmap of the benchmark's hashes filters out nearly all windows before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    when,
)

from tallygrid.llm import arrays
from tallygrid.llm.frames import (
    pack_and_lookup,
    document_key,
    keeps_only_result,
    stage,
    unpack_row,
)
from tallygrid.llm.texts import Texts, get_bytes_and_offsets, iter_row_chunks
from tallygrid.operators.joins import lookup_join

# Spelled-out English numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
# Units of length, mass, volume, time and money. Matched only after a number; a plural s is allowed.
UNITS = """mm cm m km metre meter kilometre kilometer inch inches foot feet yard mile
    mg g kg gram kilogram ounce oz pound lb ton ml l litre liter cup gallon
    second minute hour day week month year cent dollar euro percent degree mph""".split()
# English words that are not treated as names, even when capitalised at the start of a sentence.
COMMON_SENTENCE_STARTERS = (
    """a after all an and as at before but by each every for from he her his how i if
    in it its of on she so that the their then there these they this to we what when where which
    while who why with you""".split()
)

_NUMBER, _UNIT, _NAME = 1, 2, 3
_BITMAP_BITS = 26
_WINDOWS_SCHEMA = """document struct<doc_id: bigint, variant: bigint>, width bigint, position bigint,
    start bigint, stop bigint, key bigint, exact boolean, slots array<bigint>"""


@dataclass(frozen=True)
class WindowConfig:
    """Window size in `tokens`. A shorter item forms one window, or is skipped if below `shortest`."""

    tokens: int = 10
    shortest: int = 5


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Add `contaminated`, `reparameterised` and the sorted matching `item_ids` to every row.

    Each row is checked against its own text, regardless of its id; null or empty text is not
    contaminated. Existing columns are preserved unless they share a name with an added column.
    """
    matches = benchmark_matches(documents, benchmark, rules).groupBy("document")
    matches = matches.agg(
        F.max("reparameterised").alias("reparameterised"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return unpack_row(
        pack_and_lookup(documents, document_key(), matches),
        contaminated=col("item_ids").isNotNull(),
        reparameterised=coalesce("reparameterised", lit(False)),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    matches = benchmark_matches(documents, benchmark, rules)
    return unpack_row(pack_and_lookup(documents, document_key(), matches, "anti"))


@keeps_only_result
def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return one row per match: `document`, `item_id`, `start`, `stop` and `reparameterised`.

    `start` and `stop` are byte offsets into the document. Matching ignores case, punctuation and
    whitespace. `benchmark` must have `item_id` and `text` columns. Items are deduplicated by text,
    keeping the smallest id, and items without text never match.
    """
    items = benchmark.groupBy("text").agg(
        F.min(col("item_id").cast("bigint")).alias("doc_id")
    )
    items = items.select(document_key(), "text")
    index = stage(
        _build_window_index(
            items.mapInArrow(
                partial(_extract_benchmark_windows, rules=rules), _WINDOWS_SCHEMA
            )
        )
    )
    widths = [row.width for row in index.select("width").distinct().collect()]
    extract_candidates = partial(
        _extract_candidate_windows, widths=widths, bitmap=_build_key_bitmap(index)
    )
    candidates = stage(
        documents.select(document_key(), "text").mapInArrow(
            extract_candidates, _WINDOWS_SCHEMA
        )
    )

    index = index.selectExpr(
        "key", "document AS item", "position AS offset", "slots AS item_slots", "needed"
    )
    bindings = array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots"))))
    return (
        lookup_join(candidates, index, ["key"], "inner")
        .withColumn("slots", expr("IF(exact, item_slots, slots)"))
        .groupBy("document", "item", col("position") - col("offset"))
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.max("exact").alias("quoted"),
            (size(collect_set("offset")) >= F.max("needed")).alias("covered"),
            bindings.alias("bindings"),
        )
        .where("quoted OR covered")
        .where("""quoted OR size(bindings) = size(array_distinct(bindings.item_slots))
                     AND size(bindings) = size(array_distinct(bindings.slots))""")
        .selectExpr(
            "document",
            "item.doc_id AS item_id",
            "start",
            "stop",
            "bindings.item_slots != bindings.slots AS reparameterised",
        )
    )


def _build_window_index(windows: DataFrame) -> DataFrame:
    """Select the benchmark windows to index, with the number `needed` for a template match.

    A template window is distinctive if it has more literal words than slots; a slot-only template
    would match any list of names. An item with no distinctive window must match on all of its
    windows, and must contain at least one literal word.
    """
    item_window = Window.partitionBy("document")
    is_distinctive = expr("NOT exact AND 2 * size(slots) < width")
    has_literal = F.max(expr("size(slots) < width")).over(item_window)
    return (
        windows.withColumn(
            "whole", has_literal & ~F.max(is_distinctive).over(item_window)
        )
        .withColumn(
            "needed",
            when(col("whole"), F.max("position").over(item_window) + 1).otherwise(1),
        )
        .where(col("exact") | is_distinctive | col("whole"))
    )


def _build_key_bitmap(index: DataFrame) -> np.ndarray:
    """Build a membership bitmap indexed by the leading `_BITMAP_BITS` bits of each key."""
    bits = index.selectExpr(f"shiftrightunsigned(key, {64 - _BITMAP_BITS}) AS bit")
    nonzero_words = bits.groupBy(expr("bit div 64 AS word"))
    nonzero_words = nonzero_words.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    words = np.zeros(2**_BITMAP_BITS // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _extract_benchmark_windows(
    batches: Iterator[pa.RecordBatch], rules: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        templates = _Templates.of(batch)
        lengths = np.diff(templates.bounds)
        widths = np.minimum(lengths, rules.tokens).repeat(lengths)
        for width in np.unique(widths[widths >= min(rules.shortest, rules.tokens)]):
            for exact, keys in templates.keys(width):
                yield templates.windows(
                    np.flatnonzero(widths == width), width, keys, exact
                )


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        templates = _Templates.of(batch)
        for width in widths:
            for exact, keys in templates.keys(width):
                bits = (keys >> (64 - _BITMAP_BITS)).view(np.int64)
                candidates = np.flatnonzero(
                    bitmap.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1
                )
                yield templates.windows(candidates, width, keys, exact)


@dataclass(frozen=True)
class _Templates:
    """A batch of tokenised texts, with each token's hash and slot type (0 for a literal word)."""

    documents: pa.Array
    bounds: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Templates":
        texts = Texts.of(batch["text"])
        is_digit = texts.is_digit()
        inner = texts.data[1:-1]
        in_token = texts.is_letter() | is_digit
        in_token[1:-1] |= (
            ((inner == ord(".")) | (inner == ord(","))) & is_digit[:-2] & is_digit[2:]
        )
        tokens = texts.tokens(in_token)
        vocab, token_ids = tokens.vocabulary()
        lowercased = pc.utf8_lower(vocab)
        data, bounds = get_bytes_and_offsets(lowercased)

        def is_in(word_list: list[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(lowercased, pa.array(word_list, lowercased.type))
            )

        is_number = np.isin(data[bounds[:-1]], list(b"0123456789")) | is_in(
            NUMBER_WORDS
        )
        is_unit = is_in(UNITS + [f"{unit}s" for unit in UNITS])
        is_name = np.asarray(pc.utf8_is_title(vocab)) & ~is_in(COMMON_SENTENCE_STARTERS)
        slot_types = np.select([is_number, is_name], [_NUMBER, _NAME]).astype(np.uint8)[
            token_ids
        ]
        follows_number = np.append(False, slot_types == _NUMBER)
        follows_number[tokens.bounds] = False
        slot_types[follows_number[:-1] & is_unit[token_ids]] = _UNIT
        hashes = arrays.hash_spans(data, bounds[:-1], bounds[1:])[token_ids]
        spans = tokens.starts, tokens.stops
        return cls(
            batch["document"], tokens.bounds, texts.bounds, *spans, hashes, slot_types
        )

    def keys(self, width: int) -> Iterator[tuple[bool, np.ndarray]]:
        """Yield `(exact, hashes)` for the windows starting at each token: verbatim, then templated."""
        yield True, arrays.hash_windows(self.values, width)
        yield False, arrays.hash_windows(
            np.where(self.kinds, self.kinds, self.values), width
        )

    def windows(
        self, start_idx: np.ndarray, width: int, keys: np.ndarray, exact: bool
    ) -> pa.RecordBatch:
        """Build a record batch of the windows starting at the token indices `start_idx`.

        Windows that cross a text boundary and template windows without slots are dropped.
        """
        rows = np.searchsorted(self.bounds, start_idx, "right") - 1
        in_bounds = start_idx + width <= self.bounds[rows + 1]
        start_idx = start_idx[in_bounds]
        rows = rows[in_bounds]
        token_idx = start_idx[:, None] + np.arange(width)
        is_slot = self.kinds[token_idx] > 0
        slot_counts = is_slot.sum(axis=1)
        slots = self.values[token_idx[is_slot]].view(np.int64)
        columns = {
            "document": self.documents.take(rows),
            "width": np.full(len(rows), width),
            "position": start_idx - self.bounds[rows],
            "start": self.starts[start_idx] - self.origins[rows],
            "stop": self.stops[start_idx + width - 1] - self.origins[rows],
            "key": keys[start_idx].view(np.int64),
            "exact": np.full(len(rows), exact),
            "slots": arrays.to_list_array(
                slots, arrays.lengths_to_offsets(slot_counts)
            ),
        }
        return pa.record_batch(columns).filter(exact | (slot_counts > 0))
