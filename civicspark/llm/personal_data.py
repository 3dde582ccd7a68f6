"""Finding personal data by rules and by the contexts that the rules' finds teach, with built-in functions only.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. The words around them are
*patterns*, and every seed or other identifier-like token that occurs in a pattern is an *instance* of it. Patterns and
instances then score each other in turns (Agichtein and Gravano, "Snowball"): a pattern is as reliable as its
instances, and an instance is as likely as the reliable patterns that it occurs in. So if "call me on" is nearly always
followed by a valid phone number, a number in a local format after those words is found too, wherever else it occurs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from civicspark.llm import corpus
from civicspark.operators.relational import skew_join
from civicspark.session import materialize_as_table

# Possessive repeats and look-behinds change no match here, but keep the search linear and off the stack in long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(SEED_PATTERNS)
# Six or more letters, digits and joining signs, among them a digit or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9@._/+-])(?=[\p{L}._/+-]*+[0-9@])[\p{L}0-9@._/+-]{5,}[\p{L}0-9]"
)
_CONTEXT_CHARS = 60
# Every pattern is scored as if it also had this many wrong instances, so a few lucky ones do not make it reliable.
_CONFIDENCE_SMOOTHING = 2


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, max_passes: int = 3
) -> DataFrame:
    """Per input row ``doc_id`` and ``spans``: ``kind``, ``start``, exclusive ``end``, ``seed`` and ``confidence``.

    Positions count code points from 0, and spans are sorted by kind, as in ``KINDS``, and start. Seeds are the
    leftmost non-overlapping matches of each of ``SEED_PATTERNS`` that pass its check: IP parts up to 255, 13 to 19 card
    digits with a valid Luhn sum, 9 to 15 phone digits. Discovered spans never overlap a seed. Each of up to
    ``max_passes`` lets what has been discovered teach further patterns. An instance counts once per pattern, so
    copies of a document add no evidence.

    Null and empty texts have no spans. Rows with a missing or repeated id each get the spans of their own text.
    Other columns are ignored, and no rows give no rows.
    """
    mentions = materialize_as_table(
        _extract_mentions(corpus.select_keyed_texts(docs)), "mentions"
    )
    seeds = mentions.filter("kind is not null").withColumn("confidence", lit(1.0))
    beliefs = _bootstrap(
        mentions,
        seeds.select("value", "kind", "confidence"),
        min_confidence,
        max_passes,
    )
    discovered = skew_join(
        mentions.filter("kind is null").drop("kind"), beliefs, ["value"]
    )

    order = array_position(lit(KINDS), col("kind"))
    span = struct("kind", "start", "end", "seed", "confidence").alias("span")
    spans = (
        seeds.withColumn("seed", lit(True))
        .unionByName(discovered.withColumn("seed", lit(False)))
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct(order, span)))["span"].alias("spans"))
    )
    found = skew_join(docs.select(corpus.row_key()), spans, ["row_key"], "left")
    return found.selectExpr("row_key.doc_id", "coalesce(spans, array()) as spans")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Seeds and, with a null ``kind``, the other identifiers: ``value``, ``start``, ``end`` and ``patterns``."""
    searches = [*SEED_PATTERNS.items(), (None, _IDENTIFIER_PATTERN)]
    matches = (
        texts.filter(col("text").rlike("[0-9@]"))
        .select(
            "row_key",
            inline(
                concat(*(_extract_matches(kind, pattern) for kind, pattern in searches))
            ),
        )
        .distinct()
    )
    in_document = Window.partitionBy("row_key")
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("row_key", "kind").orderBy("index")
    )
    is_seed = col("kind").isNotNull()
    last_end = F.max(when(is_seed, col("end"))).over(in_document.orderBy("start"))
    next_start = F.min(when(is_seed, col("start"))).over(
        in_document.orderBy(desc("start"))
    )
    return (
        matches.withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid_match(col("kind"), col("value")))
        .withColumn("covered", (last_end > col("start")) | (next_start < col("end")))
        .filter("kind is not null or covered is not true")
        .select(
            "row_key",
            "kind",
            "value",
            "start",
            "end",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches(kind: str | None, pattern: str) -> Column:
    """Each match in ``text`` with the length of the ``gap`` since the last one, and the text on both sides."""
    gaps = split("text", pattern)
    values = regexp_extract_all("text", lit(pattern), 0)
    parts = arrays_zip(
        values.alias("value"),
        gaps.alias("before"),
        F.slice(gaps, 2, size(gaps)).alias("after"),
    )

    def describe(part: Column, index: Column) -> Column:
        return struct(
            lit(kind).cast("string").alias("kind"),
            index.alias("index"),
            part["value"].alias("value"),
            length(part["before"]).alias("gap"),
            right(part["before"], lit(_CONTEXT_CHARS)).alias("before"),
            left(part["after"], lit(_CONTEXT_CHARS)).alias("after"),
        )

    described = transform(
        F.filter(parts, lambda part: part["value"].isNotNull()), describe
    )
    return when(col("text").rlike(pattern), described).otherwise(array())


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_extract_all(value, lit("[0-9]"), 0)
    doubled = transform(
        reverse(digits),
        lambda digit, at: when(
            at % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    luhn_sum = aggregate(
        doubled, lit(0), lambda total, digit: total + digit.cast("int")
    )
    octets = forall(
        split(value, r"\."), lambda part: (part.try_cast("int") <= 255).eqNullSafe(True)
    )
    return (
        when(kind == "ip", octets)
        .when(kind == "card", size(digits).between(13, 19) & (luhn_sum % 10 == 0))
        .when(kind == "phone", size(digits).between(9, 15))
        .otherwise(True)
    )


def _context_patterns() -> Column:
    """The word ``before`` a mention, the two words before it, and the word on either side, with digits made alike."""
    before, after = (
        regexp_extract_all(regexp_replace(lower(side), "[0-9]+", "0"), lit(r"\S+"), 0)
        for side in ("before", "after")
    )
    last = try_element_at(before, lit(-1))
    slot = lit("\t")
    return array_compact(
        array(
            concat(last, slot),
            concat(try_element_at(before, lit(-2)), lit(" "), last, slot),
            concat(last, slot, try_element_at(after, lit(1))),
        )
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float, max_passes: int
) -> DataFrame:
    """The likeliest ``kind`` and its ``confidence`` for each seed ``value`` and each instance of a reliable pattern."""
    edges = materialize_as_table(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        "pattern-graph",
    )

    def likeliest(guesses: DataFrame) -> DataFrame:
        best = guesses.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        return materialize_as_table(
            best.select("value", "best.kind", "best.confidence"), "instances"
        )

    beliefs = likeliest(seeds)
    n_known = beliefs.count()
    for _ in range(max_passes):
        reliable = (
            skew_join(edges, beliefs, ["value"], "left")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"), count("*").alias("n"))
            .withColumn(
                "reliability",
                expr(
                    f"support / (sum(n) over (partition by pattern) + {_CONFIDENCE_SMOOTHING})"
                ),
            )
            .filter(col("reliability") >= min_confidence)
        )
        extracted = skew_join(edges, reliable, ["pattern"]).groupBy("value", "kind")
        beliefs = likeliest(
            beliefs.union(
                extracted.agg(expr("1 - exp(sum(ln(1 - reliability))) as confidence"))
            )
        )
        n_before, n_known = n_known, beliefs.count()
        if n_known == n_before:
            break
    return beliefs
