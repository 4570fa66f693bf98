"""Lexicon-based headline sentiment as native Spark expressions.

The method follows Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014): a valence lexicon plus heuristics for capitals,
degree boosters, negation, a contrastive 'but' and punctuation emphasis. The lexicon is an
input table (``term``, ``kind`` in valence / booster / negator, ``weight``).

Scoring is row-local: it tokenizes, looks every token up and folds the heuristics with
higher-order functions (``transform`` / ``aggregate``), so the same expression runs in batch
jobs and in streaming queries, on every executor, with no Python worker.

For the lookup, a lexicon of bounded size is turned into a literal ``array<map>`` of hash
buckets (Spark scans a map's keys linearly, so one big map would cost a scan per token). A
lexicon above ``MAX_LITERAL_TERMS`` is never collected; batch jobs then use the join-based
tagging in ``newsmill.operators.scoring``.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.text import ASCII_PUNCTUATION, WS_CLASS

# Heuristic constants of the method, as published.
CAPS_INCREMENT = 0.733          # all-caps word in mixed-case text
BOOSTER_DECAY = (1.0, 0.95, 0.9)  # booster 1, 2, 3 tokens back
NEGATION_SCALAR = -0.74         # per negator 1-3 tokens back
BUT_BEFORE = 0.5                # words before the first 'but'
BUT_AFTER = 1.5                 # words after it
EXCLAMATION_INCREMENT = 0.292   # per '!', at most four
EXCLAMATION_MAX_COUNT = 4
QUESTION_INCREMENT = 0.18       # per '?', when there are two or three
QUESTION_MAX = 0.96             # more than three
NORMALIZATION_ALPHA = 15.0      # score = s / sqrt(s^2 + alpha)
LABEL_THRESHOLD = 0.05          # >= positive, <= -threshold negative

# Largest lexicon that is collected to the driver and shipped inside the plan as a literal.
MAX_LITERAL_TERMS = 100_000

LEXICON_ENTRY = "struct<kind:string,weight:double>"

# The ASCII punctuation set, escaped for use inside a regular-expression character class.
_PUNCT = "".join("\\" + ch if ch in "\\[]^-" else ch for ch in ASCII_PUNCTUATION)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def tokens_sql(title: str) -> str:
    """SQL for the tokens of a title column: split on white space, strip outer ASCII
    punctuation, drop empty tokens (case kept)."""
    strip = sql_string(f"^[{_PUNCT}]+|[{_PUNCT}]+$")
    split = f"split({_ident(title)}, {sql_string(f'[{WS_CLASS}]+')})"
    return f"filter(transform({split}, t -> regexp_replace(t, {strip}, '')), t -> t != '')"


def tokens(title: Column | str) -> Column:
    """Column of the tokens of a title column (see ``tokens_sql``)."""
    if not isinstance(title, str):
        raise TypeError("tokens() takes a column name")
    return F.expr(tokens_sql(title))


@dataclass(frozen=True)
class Lexicon:
    """A size-checked lexicon held as ``buckets`` hash buckets of ``term -> (kind, weight)``."""

    bucket_json: str
    buckets: int
    terms: int

    @staticmethod
    def from_table(lexicon: DataFrame, max_terms: int = MAX_LITERAL_TERMS) -> Lexicon:
        """Collect a lexicon table, at most ``max_terms`` rows: the read stops after one row more
        than the bound, so an oversized table is refused without being collected."""
        rows = (
            lexicon.where(F.col("term").isNotNull())
            .select("term", "kind", F.col("weight").cast("double").alias("weight"), F.xxhash64("term").alias("h"))
            .limit(max_terms + 1)
            .collect()
        )
        if len(rows) > max_terms:
            raise LexiconTooLarge(len(rows), max_terms)
        buckets = 1 << max(6, math.ceil(math.log2(max(len(rows), 1))))
        table: list[dict] = [{} for _ in range(buckets)]
        for r in rows:
            table[r["h"] % buckets][r["term"]] = {"kind": r["kind"], "weight": r["weight"]}
        return Lexicon(json.dumps(table), buckets, len(rows))

    def literal_sql(self) -> str:
        """The bucket array; ``from_json`` of a literal is constant-folded once at planning."""
        return f"from_json({sql_string(self.bucket_json)}, 'array<map<string,{LEXICON_ENTRY}>>')"

    def lookup_sql(self, term: str) -> str:
        """SQL for ``struct<kind, weight>`` of a lower-cased token, or null when absent."""
        index = f"cast(pmod(xxhash64({term}), {self.buckets}) + 1 as int)"
        return f"try_element_at(try_element_at({self.literal_sql()}, {index}), {term})"


class LexiconTooLarge(ValueError):
    def __init__(self, n: int, limit: int):
        super().__init__(f"lexicon has more than {limit} terms ({n}); use the join-based tagging")
        self.terms = n
        self.limit = limit


def tag_tokens(title: str, lexicon: Lexicon) -> Column:
    """``array<struct<raw, term, e: struct<kind, weight>>>`` for a title column, looked up in
    the literal lexicon."""
    lookup = lexicon.lookup_sql("lower(t)")
    return F.expr(f"transform({tokens_sql(title)}, t -> named_struct('raw', t, 'term', lower(t), 'e', {lookup}))")


_LETTER = sql_string(r"\p{L}")


def _is_caps_sql(raw: str) -> str:
    # Python's str.isupper(): at least one cased character and no lower-case one.
    return f"(upper({raw}) = {raw} AND lower({raw}) != {raw})"


def _token_value_sql(tagged: str) -> str:
    """SQL lambda ``(x, i) -> value`` of token ``i``: its valence with the capitals, booster,
    negation and contrast rules applied (0 for tokens without valence)."""
    boost = " + ".join(
        f"CASE WHEN get({tagged}, i - {d}).e.kind = 'booster' THEN get({tagged}, i - {d}).e.weight * {decay}D ELSE 0D END"
        for d, decay in enumerate(BOOSTER_DECAY, start=1)
    )
    negations = " + ".join(
        f"CASE WHEN get({tagged}, i - {d}).e.kind = 'negator' THEN 1 ELSE 0 END" for d in range(1, len(BOOSTER_DECAY) + 1)
    )
    w = "x.e.weight"
    caps = f"CASE WHEN {_is_caps_sql('x.raw')} AND _cap_diff THEN signum({w}) * {CAPS_INCREMENT}D ELSE 0D END"
    contrast = (
        f"CASE WHEN _but_at > 0 AND i + 1 < _but_at THEN {BUT_BEFORE}D "
        f"WHEN _but_at > 0 AND i + 1 > _but_at THEN {BUT_AFTER}D ELSE 1D END"
    )
    value = f"(({w} + {caps}) + signum({w}) * (0D + {boost})) * power({NEGATION_SCALAR}D, {negations}) * {contrast}"
    return f"(x, i) -> CASE WHEN x.e.kind = 'valence' AND {w} != 0 THEN {value} ELSE 0D END"


def with_score(
    df: DataFrame, tagged_col: str, title_col: str, out_col: str = "sentiment_score", label_col: str | None = None
) -> DataFrame:
    """Add ``out_col``: the compound score in [-1, 1], rounded to four decimals, from a column of
    tagged tokens (``array<struct<raw, term, e: struct<kind, weight>>>``) and the raw title
    (0.0 for a null or empty title), and optionally ``label_col`` with the three-way label.

    The work is staged over three projections so the tagged array is an attribute wherever it is
    referenced: Catalyst does not collapse projections that would duplicate an expensive
    expression, so tokenizing and lookups run once per row. Expressions are Spark SQL text, so
    building the plan costs one parse per stage."""
    keep = [c for c in df.columns if c != tagged_col]
    tagged = _ident(tagged_col)
    title = _ident(title_col)
    flags = df.select(
        *keep,
        tagged_col,
        F.expr(f"exists({tagged}, x -> x.raw rlike {_LETTER} AND NOT {_is_caps_sql('x.raw')})").alias("_cap_diff"),
        F.expr(f"array_position(transform({tagged}, x -> x.term), 'but')").alias("_but_at"),
    )
    summed = flags.select(
        *keep, F.expr(f"aggregate(transform({tagged}, {_token_value_sql(tagged)}), 0D, (acc, v) -> acc + v)").alias("_sum")
    )
    questions = f"(length({title}) - length(replace({title}, '?', '')))"
    amp = (
        f"(least(length({title}) - length(replace({title}, '!', '')), {EXCLAMATION_MAX_COUNT}) * {EXCLAMATION_INCREMENT}D"
        f" + CASE WHEN {questions} > 3 THEN {QUESTION_MAX}D WHEN {questions} > 1 THEN {questions} * {QUESTION_INCREMENT}D"
        " ELSE 0D END)"
    )
    s2 = f"(CASE WHEN _sum > 0 THEN _sum + {amp} WHEN _sum < 0 THEN _sum - {amp} ELSE 0D END)"
    score = (
        f"CASE WHEN {title} IS NULL OR {title} = '' THEN 0D "
        f"ELSE round({s2} / sqrt({s2} * {s2} + {NORMALIZATION_ALPHA}D), 4) END"
    )
    out = [*keep]
    if label_col:
        out.append(sentiment_label(F.expr(score)).alias(label_col))
    out.append(F.expr(score).alias(out_col))
    return summed.select(*out)


def with_sentiment_score(
    df: DataFrame, title_col: str, lexicon: Lexicon, out_col: str = "sentiment_score", label_col: str | None = None
) -> DataFrame:
    """Tokenize and tag ``title_col`` with a literal lexicon, then add the score (and label)."""
    tagged = df.select("*", tag_tokens(title_col, lexicon).alias("_tagged"))
    return with_score(tagged, "_tagged", title_col, out_col, label_col)


def sentiment_label(score: Column | str) -> Column:
    """'positive' at or above the threshold, 'negative' at or below its negative, else 'neutral'."""
    s = _col(score)
    return (
        F.when(s >= F.lit(LABEL_THRESHOLD), F.lit("positive"))
        .when(s <= F.lit(-LABEL_THRESHOLD), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
