"""Boilerplate line removal using templates mined with a fixed-depth parse tree (He et al., 2017).

Each line is routed to a *leaf* by its token count and then its leading tokens, with any token that
contains a digit masked as a variable. Within a leaf, tokens that many lines share at the same
position are constants and the rest are variable fields. Each constant votes for its *leader*, the
most frequent line that contains it, and lines with the same winning leader share a template. This
clusters rare variants with the recurring line they resemble. Every step is an aggregation, so the
result doesn't depend on line order, and no leaf is collected into a single task.

It takes many documents to distinguish variable fields from chance similarity, but not to detect
exact duplicates. A line without a well-supported template therefore falls back to its unmasked
*wording* as its template.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.expressions import bind_once, split_words
from yardbook.operators.joins import broadcast_if_small, join_on
from yardbook.storage import drop_materialized, materialize, releasing_shuffles

VARIABLE = "<*>"

_DOCUMENT_KEYS = ["doc_id", "version"]
_SHAPE_KEYS = ["leaf", "shape"]
_TEMPLATE_KEYS = ["leaf", "template_id"]
_SHAPE_BITS = 57


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines into templates.

    A template's lines match one representative line in token count, in their ``leading_tokens``,
    and in at least a ``similarity`` fraction of the remaining tokens. A template is recurring if it
    appears in at least ``min_documents`` documents. Lines that differ, even if only in a number,
    share a template only if it appears in at least ``min_support`` documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 2
    min_support: int = 5


def _tokens(line: Column) -> Column:
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE)
    return split_words(F.when(line.rlike("[0-9]"), masked).otherwise(line))


def _versioned_texts(documents: DataFrame) -> DataFrame:
    """Select texts with a ``version`` hash that distinguishes those sharing a ``doc_id``."""
    return documents.select("doc_id", F.hash("text").alias("version"), "text")


def _parse_lines(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Parse each non-blank line into hashes of its ``leaf``, masked ``shape`` and ``wording``.

    A line with no constant token gets a null shape and its own leaf, so that different numeric
    lines are not grouped together.
    """
    line = F.col("line")

    def build_keys(tokens: Column) -> Column:
        words = F.when(F.array_contains(tokens, VARIABLE), split_words(line)).otherwise(
            tokens
        )
        has_constant = F.exists(tokens, lambda token: token != VARIABLE)
        prefix = F.when(
            has_constant, F.slice(tokens, 1, config.leading_tokens)
        ).otherwise(words)
        leaf = F.xxhash64(F.size(tokens), prefix)
        shape = F.when(has_constant, F.xxhash64(tokens))
        keys = (
            leaf.alias("leaf"),
            shape.alias("shape"),
            F.xxhash64(words).alias("wording"),
        )
        return F.when(F.size(tokens) > 0, F.array(F.struct(*keys)))

    lines = texts.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(
        *_DOCUMENT_KEYS, "line_no", F.inline(bind_once(_tokens(line), build_keys))
    )


def _first_line() -> Column:
    return F.min(F.struct(*_DOCUMENT_KEYS, "line_no")).alias("first")


def _aggregate_shapes(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct shape with its occurrence count (``uses``) and its first ``line``."""
    first_occurrences = (
        lines.groupBy(_SHAPE_KEYS)
        .agg(F.count("*").alias("uses"), _first_line())
        .groupBy("first.doc_id", "first.version")
        .agg(
            F.collect_list(F.struct(*_SHAPE_KEYS, "uses", "first.line_no")).alias(
                "wanted"
            )
        )
    )

    def attach_lines(text_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda shape: shape.withField("line", text_lines[shape["line_no"]]),
        )

    source_texts = join_on(
        texts, broadcast_if_small(first_occurrences, lines.count()), _DOCUMENT_KEYS
    )
    shapes = source_texts.select(
        F.inline(bind_once(F.split("text", "\n"), attach_lines))
    )
    return shapes.distinct().select(*_SHAPE_KEYS, "uses", "line")


def _template_id(config: TemplateConfig) -> Column:
    """Derive a line's template ID from its ``length`` and ``frequent`` fields, or return null.

    The template's support is estimated from the line's k most frequent fields, where k is the
    number that must match. Fields with at most half that support are treated as variable, even if
    their values also recur. If no leader gets enough votes, the ID is a hash of the constants, so
    lines with the same constants share a template.
    """
    length = F.col("length")
    prefix_length = F.least(length, F.lit(config.leading_tokens))
    min_matches = F.ceil(F.round((length - prefix_length) * config.similarity, 6)).cast(
        "int"
    )
    sorted_support = F.sort_array(F.col("frequent.support"), asc=False)

    def select_constants(support: Column) -> Column:
        return F.filter("frequent", lambda field: 2 * field["support"] > support)

    def select_leader(votes: Column) -> Column:
        offset = F.greatest(min_matches - 1, F.lit(0))
        return F.array_max(
            F.filter(votes, lambda vote, i: vote == F.get(votes, i + offset))
        )

    def resolve_id(fields: Column) -> Column:
        leader = bind_once(F.sort_array(fields["leader"]), select_leader)
        return F.coalesce(leader, F.xxhash64(F.sort_array(fields["field"])))

    support = sorted_support[F.greatest(prefix_length + min_matches - 1, F.lit(0))]
    return F.when(
        F.size("frequent") >= prefix_length + min_matches,
        bind_once(bind_once(support, select_constants), resolve_id),
    )


def _shape_priority() -> Column:
    """Return a key that identifies a shape within its leaf and sorts by log2 frequency bucket."""
    frequency_bits = F.shiftleft(F.floor(F.log2("uses")), _SHAPE_BITS)
    return frequency_bits + F.shiftrightunsigned("shape", 64 - _SHAPE_BITS)


def _assign_templates(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Assign a ``template_id`` to each shape that is similar enough to others in its leaf."""
    fields = (
        shapes.withColumns({"length": F.size("tokens"), "standing": _shape_priority()})
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .withColumn("field", F.xxhash64("leaf", "place", "token"))
    )
    # Leading tokens are the same for every line in a leaf, so exclude them from the vote.
    leader = F.max(F.when(F.col("place") >= config.leading_tokens, F.col("standing")))
    support = fields.groupBy("field").agg(
        F.sum("uses").alias("support"), leader.alias("leader")
    )
    template_id = F.explode(F.array_compact(F.array(_template_id(config))))
    return (
        join_on(
            fields, support.filter(F.col("support") >= config.min_support), ["field"]
        )
        .groupBy(*_SHAPE_KEYS, "length")
        .agg(F.collect_list(F.struct("field", "support", "leader")).alias("frequent"))
        .select(*_SHAPE_KEYS, template_id.alias("template_id"))
    )


def _count_recurring_templates(matched: DataFrame, min_documents: int) -> DataFrame:
    counts = matched.groupBy(_TEMPLATE_KEYS).agg(
        F.count_distinct(F.struct(*_DOCUMENT_KEYS)).alias("n_documents"),
        F.count("*").alias("n_lines"),
        _first_line(),
    )
    return counts.filter(F.col("n_documents") >= min_documents)


def _mine_templates(
    texts: DataFrame, config: TemplateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines with their template IDs, and the counts of recurring templates.

    A line is flagged ``verbatim`` if it falls back to its own wording as its template.
    """
    with releasing_shuffles(texts.sparkSession):
        parsed = materialize(_parse_lines(texts, config))
        leaf_counts = (
            parsed.groupBy("leaf")
            .count()
            .filter(F.col("count") >= config.min_documents)
        )
        leaves = leaf_counts.select(
            "leaf", (F.col("count") >= config.min_support).alias("busy")
        )
        lines = materialize(join_on(parsed, leaves, ["leaf"]))
        drop_materialized(parsed)
        eligible_lines = lines.filter("busy AND shape IS NOT NULL")
        tokens = _tokens(F.col("line")).alias("tokens")
        shapes = materialize(
            _aggregate_shapes(eligible_lines, texts).select(
                *_SHAPE_KEYS, "uses", tokens
            )
        )
        candidates = materialize(_assign_templates(shapes, config))
        supported = _count_recurring_templates(
            join_on(eligible_lines, candidates, _SHAPE_KEYS), config.min_support
        )
        templates = join_on(candidates, supported, _TEMPLATE_KEYS, "left_semi")
        matched = materialize(
            join_on(lines, templates, _SHAPE_KEYS, "left").select(
                *(*_DOCUMENT_KEYS, "line_no", *_SHAPE_KEYS),
                F.coalesce("template_id", "wording").alias("template_id"),
                F.col("template_id").isNull().alias("verbatim"),
            )
        )
        drop_materialized(lines, shapes, candidates)
    return matched, _count_recurring_templates(matched, config.min_documents)


def recurring_templates(
    documents: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each recurring ``template`` with its ``n_documents`` and ``n_lines``, for review.

    A template is rendered with a variable placeholder wherever any two of its lines differ.
    """
    texts = _versioned_texts(documents)
    matched, recurring = _mine_templates(texts, config)
    verbatim, line = F.col("verbatim"), F.col("line")
    shape = F.when(verbatim, F.col("template_id")).otherwise(F.col("shape"))
    matched = join_on(matched, recurring, _TEMPLATE_KEYS, "left_semi").withColumn(
        "shape", shape
    )
    tokens = F.when(verbatim, split_words(line)).otherwise(_tokens(line))
    token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(VARIABLE)
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    return (
        _aggregate_shapes(matched, texts)
        .join(
            matched.select(*_SHAPE_KEYS, "template_id", "verbatim").distinct(),
            _SHAPE_KEYS,
        )
        .select(*_TEMPLATE_KEYS, F.posexplode(tokens).alias("place", "token"))
        .groupBy(*_TEMPLATE_KEYS, "place")
        .agg(token.alias("token"))
        .groupBy(_TEMPLATE_KEYS)
        .agg(F.array_join(ordered_tokens, " ").alias("template"))
        .join(recurring, _TEMPLATE_KEYS)
        .select("template", "n_documents", "n_lines")
    )


def drop_template_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from each document's ``text``.

    With ``keep_first``, a template's first line in the lowest ``doc_id`` is kept, so one copy of a
    heavily duplicated text remains. ``count_as`` names a column to add, or replace, with the number
    of lines dropped. All other columns pass through, whatever their names.

    Lines are split on line feeds. A line with a digit in every token matches only exact duplicates,
    and blank lines are always kept. No rows are dropped: a null text stays null, and a text that
    loses all its lines becomes empty. Rows with equal ``doc_id`` (null-safe) and ``text`` count as
    one document and are cleaned identically.
    """
    matched, recurring = _mine_templates(_versioned_texts(documents), config)
    lines_to_drop = join_on(matched, recurring, _TEMPLATE_KEYS)
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            F.struct(*_DOCUMENT_KEYS, "line_no") != F.col("first")
        )
    with releasing_shuffles(documents.sparkSession):
        drops_by_doc = materialize(
            lines_to_drop.groupBy(_DOCUMENT_KEYS).agg(
                F.collect_set("line_no").alias("drop")
            )
        )
    drops_by_doc = broadcast_if_small(
        drops_by_doc, drops_by_doc.select(F.explode("drop")).count()
    )
    drop_materialized(matched)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "drop"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    cleaned = F.when(F.col("drop").isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), rebuild_text)
    )
    row = F.col("row").withField("text", cleaned)
    if count_as:
        row = row.withField(
            count_as, F.coalesce(F.array_size("drop"), F.lit(0)).cast("long")
        )
    rows = documents.select(
        "doc_id", F.hash("text").alias("version"), F.struct("*").alias("row")
    )
    return join_on(rows, drops_by_doc, _DOCUMENT_KEYS, "left").select(
        F.inline(F.array(row))
    )
