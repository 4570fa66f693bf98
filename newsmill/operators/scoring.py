"""Headline scoring jobs: attach ``sentiment`` and ``sentiment_score`` to article rows.

Two physical strategies give the same result:

* **literal lexicon** (default, batch and streaming): a lexicon of proven bounded size is shipped
  inside the plan as hash buckets; scoring is a narrow, row-local projection with no shuffle.
* **join tagging** (batch only, for lexicons above the literal bound): tokens are exploded with
  their position, tagged by an equi-join with the lexicon, regrouped per row and folded by the
  same expression. Only the tokens of one title are ever grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions import sentiment as S
from newsmill.sources.schemas import SCORED_TABLE

SCORED_COLUMNS = ["id", "title", "text", "source", "timestamp", "sentiment", "sentiment_score"]


def load_lexicon(lexicon: DataFrame, max_terms: int = S.MAX_LITERAL_TERMS) -> S.Lexicon | None:
    """The lexicon as a literal when it holds at most ``max_terms`` terms, else None."""
    try:
        return S.Lexicon.from_table(lexicon, max_terms)
    except S.LexiconTooLarge:
        return None


def score(
    df: DataFrame,
    lexicon: DataFrame | S.Lexicon,
    title_col: str = "title",
    key_cols: Sequence[str] = (),
    max_literal_terms: int = S.MAX_LITERAL_TERMS,
) -> DataFrame:
    """``df`` plus ``sentiment_score`` (double, four decimals) and ``sentiment`` for ``title_col``.

    ``key_cols`` must identify a row uniquely; it is only needed when the lexicon is too large to
    ship as a literal and the join tagging is used."""
    lit_lex = lexicon if isinstance(lexicon, S.Lexicon) else load_lexicon(lexicon, max_literal_terms)
    if lit_lex is not None:
        return S.with_sentiment_score(df, title_col, lit_lex, label_col="sentiment")
    if df.isStreaming:
        raise ValueError("a lexicon above the literal bound can only score batch input")
    if not key_cols:
        raise ValueError("key_cols are required to score with a large lexicon")
    return _score_by_join(df, lexicon, title_col, list(key_cols))


def _score_by_join(df: DataFrame, lexicon: DataFrame, title_col: str, keys: list[str]) -> DataFrame:
    toks = df.select(*keys, F.posexplode(S.tokens(title_col)).alias("pos", "raw")).withColumn("term", F.lower("raw"))
    lex = lexicon.select("term", F.struct("kind", F.col("weight").cast("double").alias("weight")).alias("e"))
    tagged = toks.join(lex, "term", "left")
    per_row = tagged.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "raw", "term", "e"))).alias("_tagged"))
    empty = F.array().cast(f"array<struct<pos:int,raw:string,term:string,e:{S.LEXICON_ENTRY}>>")
    out = df.join(per_row, keys, "left").withColumn("_tagged", F.coalesce("_tagged", empty))
    return S.with_score(out, "_tagged", title_col, label_col="sentiment")


def to_scored_table(scored: DataFrame) -> DataFrame:
    """The seven columns of the scored table, the score as a 32-bit float."""
    return scored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORED_TABLE.fields])


def from_scored_table(table: DataFrame) -> DataFrame:
    """Read back a scored table: the float score is returned to its exact four-decimal value."""
    return table.withColumn("sentiment_score", F.round(F.col("sentiment_score").cast("double"), 4))


def scored_messages(scored: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One JSON object per scored article; null fields are left out, the score is a JSON number."""
    body = F.to_json(F.struct(*[F.col(c) for c in SCORED_COLUMNS]))
    return scored.select(*keep, body.alias("value"))
