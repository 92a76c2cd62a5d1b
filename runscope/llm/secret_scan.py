"""Credentials in documents, told apart by who else has them.

Patterns find candidates. A value copied by many owners is an example from
some manual; one that a single owner has may be live. So the hashes of all
candidates are counted over the corpus by distinct repositories and owners.
Everything is DataFrame functions, and values themselves are never returned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import save


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, and the fewest characters a
    secret has; shorter matches are passed over."""

    name: str
    pattern: str
    group: int
    least: int


BASE_KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs would match in every word.
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Tokens with a fixed prefix and private keys, which the patterns above miss.
MORE_KINDS = (Kind("marked", r"gh[pousr]_[A-Za-z0-9]+|xox[abprs]-[A-Za-z0-9-]+|-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 20),)

# From this many owners on, a value counts as a widely copied example.
EXAMPLE_OWNERS = 3
# Matches of a text whose positions are summed together.
BLOCK = 256


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """The kind's spans in code points, found left to right without overlap."""
    pattern = F.lit(kind.pattern)
    gaps, whole, values = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, 0), F.regexp_extract_all(text, pattern, kind.group)
    parts = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), F.transform(whole, F.char_length).alias("long"), values.alias("value"))
    placed = _once(parts, lambda p: F.arrays_zip(p.alias("p"), _ends(p).alias("end")))
    kept = F.filter(placed, lambda x: F.char_length(x["p"]["value"]) >= kind.least)
    spans = F.transform(
        kept,
        lambda x: F.struct(
            (x["end"] - x["p"]["long"]).alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind.name).alias("kind"), F.sha2(x["p"]["value"], 256).alias("value")
        ),
    )
    return F.when(text.rlike(kind.pattern), spans)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where `value` is computed a single time: inside a function
    over an array, it would be computed again for every element."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column, start: Column) -> Column:
    """Running sums of an array, from `start` on."""
    zero = F.struct(start.alias("at"), F.array().cast("array<int>").alias("ends"))
    step = lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["ends"], F.array(s["at"] + n)).alias("ends"))
    return F.aggregate(lengths, zero, step)["ends"]


def _ends(parts: Column) -> Column:
    """Running ends of the matches: the lengths of all gaps and matches so far.

    Appending copies an array, so sums run within blocks of matches; texts with
    very many matches would take quadratic time otherwise."""
    total = lambda block: F.aggregate(block, F.lit(0), lambda s, n: s + n)
    lengths = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["long"], F.lit(0)))
    blocks = _once(lengths, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda k: F.slice(all_, k, BLOCK)))
    ends = lambda b: F.zip_with(b, _running(F.transform(b, total), F.lit(0)), lambda block, end: _running(block, end - total(block)))
    return F.flatten(_once(blocks, ends))


def span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end, in order of their start."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner_column: str = "source", repository_column: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `doc_id`, `spans` (start, end, kind and value hash of
    every candidate, sorted by start), and how many of the document's distinct
    values are `n_examples`, found under `EXAMPLE_OWNERS` owners or more, or
    `n_owner_specific`.

    Positions are code points, ends exclusive. Null and empty texts hold no
    secrets. Null owners and repositories count as none, so a value that only
    they have is owner-specific. Rows that share a `doc_id` share the counts.
    Other columns play no part."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    found = [F.coalesce(_spans(text, kind, k), none) for k, kind in enumerate(BASE_KINDS + MORE_KINDS)]
    rows = save(docs.select("doc_id", F.col(owner_column).alias("owner"), F.col(repository_column).alias("repository"), F.array_sort(F.concat(*found)).alias("spans")))
    values = rows.select("doc_id", "owner", "repository", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    # One row per value and owner first, so a value found everywhere is reduced before it is counted.
    owners = values.groupBy("value", "owner").agg(F.countDistinct("repository").alias("repositories"))
    spread = owners.groupBy("value").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    example = (F.col("owners") >= EXAMPLE_OWNERS) & (F.col("repositories") >= EXAMPLE_OWNERS)
    counts = values.select("doc_id", "value").distinct().join(spread, "value").groupBy("doc_id").agg(F.count_if(example).alias("n_examples"), F.count_if(~example).alias("n_owner_specific"))
    joined = rows.select("doc_id", "spans").join(counts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", "spans", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_examples", "n_owner_specific")))
