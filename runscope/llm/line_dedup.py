"""Removes lines that documents repeat, word for word or nearly so.

MinHash signatures, in short bands, bring similar lines into one bucket. They
are taken over longer shingles that begin at words, and at every character of a
long word's rest, so each character counts. Each line is then compared with its
buckets' representatives by the exact Jaccard similarity of the short shingles
at every character. That settles buckets whose lines are all alike, however many
they are. In all others, lines that are not yet in one group are compared with
each other. Small bitmaps of the lines' shingles rule out nearly all unlike pairs
for certain, so few texts are read. Lines that links connect form a group, of
which one line stays. Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import connected_components, save
from runscope.session import scratch_folder

SHINGLE, ANCHORED = 5, 9
SIMILARITY = 0.8
BANDS, ROWS = 4, 2

# How often lines unlike their bucket's representative get another one. This
# saves comparisons and doesn't change which lines are found similar.
TURNS = 2

# Numbers of 64 bits in the bitmap of a line's shingles.
SKETCH = 16

# Lines that one task compares with as many others at a time; larger buckets are
# cut into blocks, and each block meets every other.
BLOCK = 2048

# Pairs of lines whose texts one task compares, on average.
PAIRS_PER_TASK = 4000

# Scripts written without spaces: every character may begin a shingle there.
_UNSPACED = r"[฀-໿က-႟ក-៿⺀-퟿豈-￯]"
_ANCHORED = rf"(?s)(?:(?<!\S)|(?<=\S{{{ANCHORED}}})|(?<={_UNSPACED}))(?=(\S.{{0,{ANCHORED - 1}}}))"
_SHINGLES = rf"(?s)(?=(.{{{SHINGLE}}}))"

# Size of the filters that pick rows before a shuffle; a hash may match by
# chance, which costs time but never changes a result.
FILTER_BITS = 1 << 23


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines with text: `id`, `line_no`, `line` and two hashes that name it."""
    rows = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(F.col(text_column), "\n", -1)).alias("line_no", "line"))
    return rows.where(F.trim("line") != "").select("*", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def _signatures(lines: DataFrame) -> DataFrame:
    """A row per distinct line: how often it occurs, the smallest id of a
    document that has it, and its MinHash values."""
    words = lines.select("id", "h1", "h2", F.posexplode(F.regexp_extract_all("line", F.lit(_ANCHORED), 1)).alias("k", "shingle"))
    hashed = words.select("id", "h1", "h2", "k", F.hash("shingle").alias("h"))
    # Multiples of the golden ratio: each reorders the hashes in its own way.
    salts = [((k + 1) * 0x9E3779B9) % (1 << 32) - (1 << 31) for k in range(BANDS * ROWS)]
    least = [F.min(F.col("h").bitwiseXOR(F.lit(s).cast("int"))).alias(f"m{k}") for k, s in enumerate(salts)]
    found = hashed.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count_if(F.col("k") == 0).alias("n"), *least)
    return found.select("id", "h1", "h2", "n", *(f"m{k}" for k in range(BANDS * ROWS)))


def _shared(entries: DataFrame) -> DataFrame:
    """The rows whose `bucket` holds at least two."""
    shared = save(entries.groupBy("bucket").count().where("count > 1").select("bucket"))
    return save(_passing(entries, shared, "bucket").join(shared, "bucket", "left_semi"))


def _members(distinct: DataFrame) -> DataFrame:
    """The lines `h1` of every `bucket` that holds at least two. Lines share one
    if they agree in a band and in any one value outside it, as similar lines
    that agree in a band nearly always do and others seldom."""
    values = range(BANDS * ROWS)
    bands = F.array(*(F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)))
    agreed = _shared(distinct.select("h1", *(f"m{k}" for k in values), F.posexplode(bands).alias("band", "bucket")))
    further = F.array(*(F.when(F.col("band") != k // ROWS, F.xxhash64("bucket", F.lit(k), f"m{k}")) for k in values))
    return _shared(agreed.select("h1", F.explode(F.array_compact(further)).alias("bucket")))


def _represented(members: DataFrame) -> DataFrame:
    """The members of each bucket with one of them, its representative, as the
    pair `a`, `b` to compare."""
    reps = members.groupBy("bucket").agg(F.min("h1").alias("a"))
    return members.join(reps, "bucket").where("h1 != a").select("h1", "bucket", "a", F.col("h1").alias("b"))


def _passing(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows whose hash in `column` is among those of `wanted`, and a few more.

    A bitmap of fixed size over the wanted hashes is sent to all tasks, so the
    join that follows shuffles little else than what it returns."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    position = F.bitmap_bit_position(place)
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "part").where(F.getbit(byte, (position % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def _similar(a: str, b: str) -> Column:
    """Whether two lines' sets of character shingles have a Jaccard similarity
    of at least `SIMILARITY`. Lines shorter than a shingle are similar to none."""
    sets = [F.array_distinct(F.regexp_extract_all(x, F.lit(_SHINGLES), 1)) for x in (a, b)]
    both, sizes = F.size(F.array_intersect(*sets)), F.size(sets[0]) + F.size(sets[1])
    # |A∩B| / |A∪B| >= s, with the union written as the sizes less the intersection.
    return (both > 0) & (both * (1 + SIMILARITY) >= sizes * SIMILARITY)


def _sketches(texts: DataFrame) -> DataFrame:
    """Per line with shingles, their number `size` and a bitmap `s0`, `s1`, ...
    whose bits tell if an odd number of its shingles fall on them."""
    shingles = texts.select("h1", F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(_SHINGLES), 1))).alias("shingle"))
    placed = shingles.select("h1", F.pmod(F.hash("shingle"), F.lit(64 * SKETCH)).alias("place"))
    placed = placed.select("h1", F.shiftright("place", 6).alias("part"), F.expr("shiftleft(1L, place & 63)").alias("bit"))
    bits = [F.coalesce(F.bit_xor(F.when(F.col("part") == k, F.col("bit"))), F.lit(0)).alias(f"s{k}") for k in range(SKETCH)]
    return placed.groupBy("h1").agg(F.count("*").cast("int").alias("size"), *bits)


def _maybe_similar(a: str, b: str) -> Column:
    """False only for lines that can't be similar. Each bit in which their
    bitmaps differ takes a shingle that only one of them has."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(SKETCH)))
    # With |A∩B| >= s |A∪B|, at most this part of |A| + |B| is in one set alone.
    most = sizes * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= most) & (differ <= most)


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct pairs `a`, `b` whose lines are similar."""
    pairs = save(pairs)
    dealt = pairs.repartition(pairs.count() // PAIRS_PER_TASK + 1)
    joined = dealt.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    # Saved before it is filtered, so each line's shingles are cut once.
    return save(joined.select("a", "b", _similar("x", "y").alias("similar"))).where("similar").select("a", "b")


def _pairs_across(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """The distinct pairs `a`, `b` of lines that share a bucket, are in different
    groups (`component`) and may be similar."""
    sizes = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    mixed = sizes.where("low < high and n > 2").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = save(placed.join(mixed, "bucket").join(sketches, "h1").withColumn("own", F.pmod("h1", "blocks").cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    x = rows.select("*", F.col("own").alias("p"), every.alias("q")).alias("x")
    y = rows.select("*", every.alias("p"), F.col("own").alias("q")).alias("y")
    met = reduce(Column.__and__, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("bucket", "p", "q")))
    wanted = (F.col("x.h1") < F.col("y.h1")) & (F.col("x.component") != F.col("y.component")) & _maybe_similar("x", "y")
    return x.join(y, met & wanted).select(F.col("x.h1").alias("a"), F.col("y.h1").alias("b")).distinct()


def similar_line_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row per distinct line that has a copy or a near copy: its hashes `h1`
    and `h2`, its group (`g1`, `g2`) and the group's smallest document id,
    `keeper`."""
    lines = _lines(docs, id_column, text_column)
    distinct = save(_signatures(lines))
    members = _members(distinct)
    # One document's copy of each line to compare.
    wanted = save(distinct.select("h1", "id").join(members.select("h1").distinct(), "h1"))
    texts = save(_passing(lines.select("id", "h1", "line"), wanted, "h1").join(wanted, ["h1", "id"]).groupBy("h1").agg(F.min("line").alias("line")))
    sketches = save(_sketches(texts))
    links, unlike = [], members
    for _ in range(TURNS):
        pairs = save(_represented(unlike))
        both = pairs.select("a", "b").distinct().join(sketches.withColumnRenamed("h1", "a").alias("x"), "a").join(sketches.withColumnRenamed("h1", "b").alias("y"), "b")
        links.append(_similar_pairs(both.where(_maybe_similar("x", "y")).select("a", "b"), texts))
        unlike = save(pairs.join(links[-1], ["a", "b"], "left_anti").select("h1", "bucket"))
        if unlike.isEmpty():
            break
    groups = save(connected_components(reduce(DataFrame.union, links)).toDF("h1", "component"))
    # Lines of one bucket that are in different groups may still be similar.
    placed = members.join(groups, "h1", "left").select("h1", "bucket", F.coalesce("component", "h1").alias("component"))
    found = _similar_pairs(_pairs_across(placed, sketches), texts)
    if not found.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(found)).toDF("h1", "component")
    named = distinct.join(groups, "h1", "left").select(
        "id", "h1", "h2", "n", F.coalesce("component", "h1").alias("g1"), F.when(F.col("component").isNull(), F.col("h2")).otherwise(0).alias("g2")
    )
    repeated = named.groupBy("g1", "g2").agg(F.sum("n").alias("n"), F.min("id").alias("keeper")).where("n > 1").drop("n")
    return named.select("h1", "h2", "g1", "g2").join(repeated, ["g1", "g2"])


def remove_repeated_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with the same columns and rows, its texts without lines of which
    an equal or similar line stays elsewhere.

    Of each group of similar lines the first one in the table stays. Documents
    that lose every line keep an empty text. Blank lines and null texts stay as
    they are. Rows count one by one, whatever their ids: of equal rows one keeps
    its lines, and different texts that share an id lose only their own."""
    spark = docs.sparkSession
    path = scratch_folder(spark, "line-dedup")
    docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    lines = _lines(rows, "id", f"row.{text_column}")
    groups = save(similar_line_groups(rows, "id", f"row.{text_column}"))
    found = _passing(lines.select("id", "line_no", "h1", "h2"), groups, "h1").join(groups, ["h1", "h2"])
    own = (F.col("id") == F.col("keeper")).alias("own")
    in_doc = found.groupBy("id", "g1", "g2", own).agg(F.min("line_no").alias("first"), F.collect_list("line_no").alias("at"))
    removed = in_doc.select("id", F.when(F.col("own"), F.array_remove("at", F.col("first"))).otherwise(F.col("at")).alias("at"))
    per_doc = removed.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("gone"))
    rows = rows.join(per_doc, "id", "left")
    kept = F.filter(F.split(F.col("row")[text_column], "\n", -1), lambda line, k: ~F.array_contains("gone", k))
    text = F.when(F.size("gone") > 0, F.array_join(kept, "\n")).otherwise(F.col("row")[text_column])
    return rows.select(*((text if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns))
