"""Remove boilerplate lines, including variants that differ in a name, date or number.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., 2017): the first
level is the token count and the next levels are the leading tokens. Within a leaf, fields with
lower document support are replaced by wildcards to form the line's template. Lines whose template
recurs across documents are dropped.

The tree is represented as a grouping key rather than a data structure, and fields are classified
by frequency rather than arrival order. As a result, parsing uses only DataFrame operations and does
not depend on row order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tallygrid.llm.frames import (
    pack_and_lookup,
    document_key,
    keeps_only_result,
    stage,
    unpack_row,
)
from tallygrid.operators.joins import lookup_join

WILDCARD = "<*>"

_WHITESPACE_PATTERN = r"[\x09-\x0D]"
# Tokens that are always masked, regardless of frequency: numbers, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?:[^\s\d@]*+[\d@]|https?://)\S*+"
_MASKING_PREFILTER_PATTERN = r"[\x09-\x0D0-9@/]"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for line template extraction.

    The first `depth` tokens select the leaf, and `constant_percent` of the remaining tokens stay
    constant. Below 100 percent, one remaining token may vary no matter how short the line is. A
    template is recurring if it matches a line in at least `min_documents` documents.
    """

    depth: int = 3
    constant_percent: int = 60
    min_documents: int = 5


def drop_template_lines(
    documents: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove `template_lines` from each row's `text`, and add `n_lines` and `n_dropped`.

    Every occurrence of a recurring template is removed, including the first, so deduplicate whole
    documents beforehand. Blank lines are kept. Null text stays null and, like empty text, has zero
    lines. All rows and other columns are preserved, except that the added columns overwrite any
    with the same name.
    """
    lines_to_drop = template_lines(documents, rules).groupBy("document")
    lines_to_drop = lines_to_drop.agg(collect_set("line_no").alias("dropped"))
    joined = pack_and_lookup(documents, document_key(), lines_to_drop).withColumn(
        "lines", split("row.text", "\n")
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return unpack_row(
        joined,
        text=expr(
            rf"IF(dropped IS NULL, row.text, array_join({kept_lines_sql}, '\n'))"
        ),
        n_lines=expr("bigint(IF(row.text != '', size(lines), 0))"),
        n_dropped=expr("bigint(coalesce(array_size(dropped), 0))"),
    )


@keeps_only_result
def template_lines(
    documents: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the lines that match a recurring template.

    The output columns are `document`, `line_no` (zero-based), `template` and `n_documents`.
    Identical rows count as one document. Rows with different text count separately, even if their
    ids are equal or null. Repeated lines within a document count once.
    """
    lines = _parse_lines(documents, rules.depth)
    is_recurring = col("n_documents") >= rules.min_documents
    document_count = count_distinct(xxhash64("document")).alias("n_documents")

    # A template cannot be more frequent than its leaf, so this filter prunes most prose early.
    frequent_leaves = stage(
        lines.groupBy("leaf").agg(document_count).where(is_recurring)
    )
    candidates = lookup_join(lines, frequent_leaves, ["leaf"], "semi")
    candidates = stage(candidates.withColumn("shape", xxhash64("tokens")))
    token_sequences = candidates.groupBy("leaf", "shape", "tokens").agg(document_count)

    parsed = lookup_join(
        candidates.drop("tokens"),
        _extract_templates(stage(token_sequences), rules),
        ["shape"],
    )
    parsed = stage(parsed.withColumn("template_id", xxhash64("template")))
    recurring_templates = (
        parsed.groupBy("template_id").agg(document_count).where(is_recurring)
    )
    return lookup_join(parsed, recurring_templates, ["template_id"], "inner").select(
        "document", "line_no", "template", "n_documents"
    )


def _parse_lines(documents: DataFrame, depth: int) -> DataFrame:
    line = col("line")
    masked = regexp_replace(
        regexp_replace(line, _WHITESPACE_PATTERN, " "),
        _VARIABLE_TOKEN_PATTERN,
        WILDCARD,
    )
    normalized = when(line.rlike(_MASKING_PREFILTER_PATTERN), masked).otherwise(line)
    return (
        documents.select(document_key(), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(line.rlike(r"\S"))
        .select(
            "document",
            "line_no",
            array_remove(split(normalized, " "), "").alias("tokens"),
        )
        .withColumn("leaf", xxhash64(size("tokens"), F.slice("tokens", 1, depth)))
    )


def _extract_templates(token_sequences: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Return (`shape`, `template`) for each distinct token sequence.

    A field's support is the frequency of its token at that position within its leaf. After the
    leading tokens, each line keeps the top `constant_percent` of fields by support, including ties.
    """
    fields = token_sequences.select(
        "leaf", "shape", "n_documents", posexplode("tokens").alias("position", "token")
    ).withColumn("field", xxhash64("leaf", "position", "token"))
    field_stats = fields.groupBy("field").agg(
        F.sum("n_documents").alias("support"), count("*").alias("shapes")
    )
    fields_with_support = lookup_join(
        fields, field_stats.where("shapes > 1").drop("shapes"), ["field"]
    )
    field = struct(
        "position", "token", coalesce("support", "n_documents").alias("support")
    )
    lines = fields_with_support.groupBy("shape").agg(
        sort_array(collect_list(field)).alias("fields")
    )

    # The leading tokens are shared by the whole leaf, so they always rank highest by support.
    n_trailing_sql = f"(size(fields) - {rules.depth}L)"
    n_constant_sql = (
        f"{rules.depth} + ceil({n_trailing_sql} * {rules.constant_percent} / 100)"
    )
    if rules.constant_percent < 100:
        # Without this cap, rounding up would make every field of a short line constant.
        n_constant_sql = (
            f"least({n_constant_sql}, greatest(size(fields) - 1, {rules.depth}, 1))"
        )
    min_support_sql = f"sort_array(fields.support, false)[int(least({n_constant_sql}, size(fields))) - 1]"
    tokens_sql = f"""zip_with(fields, array_repeat({min_support_sql}, size(fields)),
                 (field, needed) -> IF(field.support >= needed, field.token, '{WILDCARD}'))"""
    return stage(
        lines.select("shape", array_join(expr(tokens_sql), " ").alias("template"))
    )
