"""Replaces personal data by surrogates of the same kind and form.

Each entity gets a replacement derived from a secret key: the same entity gets
the same one in every document, two entities never share one, and none equals
an entity that the corpus really holds. Spellings of one number, or of one name
with its title, are one entity. Addresses stay addresses, card numbers
keep a valid check digit, and a name keeps its script and the gender of its
title. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import save

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
NUMBER = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
# Titles that tell a person's gender, in Latin and Cyrillic script.
WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа|госпожа"
MEN = "Mr|Herr|Herrn|Señor|Monsieur|Господин|господин"
# A word of a name, or an initial; never the beginning of an e-mail address.
_WORD = r"(?<!\p{L})\p{Lu}(?:['’]\p{Lu})?\p{L}%s(?:-\p{Lu}\p{L}++)*+(?![A-Za-z0-9._%%+-]*+@)"
NAME_PART, NAME_WORD = _WORD % "*+", _WORD % "++"
_NEXT = rf" (?:(?:von|van|zu|der|den|de|del|la|di|da|du) )*(?:\p{{Lu}}\. ?)*(?!(?:{WOMEN}|{MEN})\.? ){NAME_WORD}"
NAME = rf"(?<!\p{{L}})(?:{WOMEN}|{MEN})\.?(?:{_NEXT})+"
ENTITY = "|".join([EMAIL, ADDRESS, PHONE, NUMBER, CARD, NAME])

SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lo"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "ло"],
}


def _draw(seed: Column, k: Column | int, n: int) -> Column:
    """A number below `n` from the seed, for position `k`."""
    return F.pmod(F.xxhash64(seed, F.lit(k) if isinstance(k, int) else k), F.lit(n)).cast("int")


def _same_form(text: Column, seed: Column) -> Column:
    """Digits become digits and letters letters of the same case."""
    pick = lambda letters, k: F.substring(F.lit(letters), _draw(seed, k, len(letters)) + 1, F.lit(1))
    change = lambda c, k: (
        F.when(c.rlike("[0-9]"), pick("0123456789", k)).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", k)).when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k)).otherwise(c)
    )
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_number(entity: Column) -> Column:
    return entity.rlike(rf"^(?:{PHONE}|{NUMBER}|{CARD})$") & ~entity.rlike(rf"^{ADDRESS}$")


def _gender(name: Column) -> Column:
    """What tells names with a woman's title from those with a man's, or null."""
    return F.when(name.rlike(rf"^(?:{WOMEN})\.? "), "w ").when(name.rlike(rf"^(?:{MEN})\.? "), "m ")


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, r"^\S+ ", "")


def _normal(entity: Column) -> Column:
    """What all spellings of an entity share: a number's digits, or a name and
    the gender of its title."""
    return F.when(_is_number(entity), _digits(entity)).when(_gender(entity).isNotNull(), F.concat(_gender(entity), F.lower(_untitled(entity)))).otherwise(F.lower(entity))


def _spelled_like(entity: Column, surrogate: Column) -> Column:
    """The surrogate with the separators or the title of this spelling."""
    place = lambda k: F.char_length(_digits(F.substring(entity, F.lit(1), k + 1)))
    digits = F.transform(F.split(entity, ""), lambda c, k: F.when(c.rlike("[0-9]"), F.substring(_digits(surrogate), place(k), F.lit(1))).otherwise(c))
    return F.when(_is_number(entity), F.array_join(digits, "")).when(_gender(entity).isNotNull(), F.concat(F.regexp_extract(entity, r"^\S+ ", 0), _untitled(surrogate))).otherwise(surrogate)


def _with_check_digit(text: Column) -> Column:
    """`text` with its last digit set so that the Luhn sum of all is a multiple of ten."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(text, "[^0-9]", "")), ""), lambda c: F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))
    counted = F.transform(digits, lambda d, k: F.when(k == 0, 0).when(k % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    total = F.aggregate(counted, F.lit(0), lambda a, b: a + b)
    return F.concat(F.regexp_replace(text, "[0-9]$", ""), F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def surrogate(entity: Column, key: Column, attempt: Column) -> Column:
    """The replacement of `entity`; another attempt gives another one. Names get
    longer by a syllable with each attempt, so there are always enough."""
    seed = F.sha2(F.concat_ws("\0", key, attempt.cast("string"), _normal(entity)), 256)
    local = F.substring_index(F.lower(entity), "@", 1)
    # Four more characters: a short local part has too few to tell entities apart.
    email = F.concat(_same_form(local, seed), _same_form(F.lit("aaaa"), F.reverse(seed)), F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "org", "net"))), _draw(seed, 99, 3) + 1))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (_draw(seed, k, 254) + 1).cast("string")), ".")
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, _same_form(F.substring(entity, F.char_length(country) + 1, F.char_length(entity)), seed))
    card = _with_check_digit(F.concat(F.substring(entity, 1, 1), _same_form(F.substring(entity, F.lit(2), F.char_length(entity)), seed)))
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    spell = lambda script: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), 4 + attempt), lambda k: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), _draw(seed, k, 16) + 1)), ""))
    woman = entity.rlike(rf"^(?:{WOMEN})\.? ")
    name = F.when(entity.rlike(r" \p{IsCyrillic}"), F.concat(spell("cyrillic"), F.when(woman, "на").otherwise("нов"))).otherwise(F.concat(spell("latin"), F.when(woman, "na").otherwise("nor")))
    return (
        F.when(entity.contains("@"), email)
        .when(entity.rlike(rf"^{ADDRESS}$"), address)
        .when(entity.rlike(rf"^(?:{PHONE}|{NUMBER})$"), phone)
        .when(entity.rlike(r"^\d"), card)
        .otherwise(F.concat(title, name))
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """`entity` (distinct, in the spelling found) and its `surrogate`.

    Spellings of one entity share a surrogate, each in its own form. Where
    two entities would share one, or one equals an entity of the table, all but
    the first draw again, until none is left; few ever need a second draw."""
    named = save(entities.select("entity", _normal(F.col("entity")).alias("name")).distinct())
    least = named.groupBy("name").agg(F.min("entity").alias("entity"))
    draw = lambda rows: rows.withColumn("surrogate", surrogate(F.col("entity"), F.lit(key), F.col("attempt")))
    table = save(draw(least.withColumn("attempt", F.lit(0))))
    while True:
        first = table.groupBy(_normal(F.col("surrogate")).alias("taken")).agg(F.min("name").alias("owner"), F.count("*").alias("n")).where("n > 1").select("taken", "owner")
        real = table.select(_normal(F.col("surrogate")).alias("taken")).join(table.select(F.col("name").alias("taken")), "taken", "left_semi").distinct().withColumn("owner", F.lit(None).cast("string"))
        clashes = first.join(real, "taken", "left_anti").unionByName(real)
        again = table.join(clashes, _normal(F.col("surrogate")) == F.col("taken")).where("owner is null or owner != name").select("name", F.lit(1).alias("more"))
        again = save(again)
        if again.isEmpty():
            return named.join(table.select("name", "surrogate"), "name").select("entity", _spelled_like(F.col("entity"), F.col("surrogate")).alias("surrogate"))
        table = save(draw(table.drop("surrogate").join(again, "name", "left").withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0))).drop("more")))


def _replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """`text` with `new` of each match in its place."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(f"(?:{pattern})"), 0).alias("found"))
    return F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.when(p["found"].isNull(), "").otherwise(new(p["found"])))), "")


def _renamed(phrase: Column, new: Column) -> Column:
    """A name, with or without title, with the surrogates of its words."""
    get = lambda gender, word: F.element_at(new, F.concat(gender, F.lower(word)))
    either = lambda word: F.coalesce(get(F.lit("w "), word), get(F.lit("m "), word))
    name = lambda word: F.when(_gender(phrase).isNull(), either(word)).otherwise(get(_gender(phrase), word))
    return _replaced(phrase, NAME_PART, lambda word: F.coalesce(F.when(F.char_length(word) == 1, F.substring(name(word), 1, 1)).otherwise(name(word)), word))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with the same columns and rows; in `text`, e-mail and IP addresses,
    phone, card and identity numbers, and names after a title are replaced. The
    words of such a name are replaced wherever the document has them, also
    without a title.

    Whole texts are searched. Null texts stay null, and texts without personal
    data stay as they are. Only rows with personal data are shuffled; rows with
    a null or repeated `doc_id` are replaced like any other."""
    private = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    rows = docs.where(private)
    found = rows.select(F.col("doc_id").alias("id"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(f"(?:{ENTITY})"), 0))).alias("found"))
    # Each word of a name is an entity, with the title.
    title = F.regexp_extract("found", r"^\S+ ", 0)
    words = F.transform(F.regexp_extract_all(_untitled(F.col("found")), F.lit(f"(?:{NAME_PART})"), 0), lambda word: F.concat(title, word))
    spelled = save(found.select("id", F.explode(F.when(_gender(F.col("found")).isNull(), F.array("found")).otherwise(words)).alias("entity")).distinct())
    table = surrogate_table(spelled.select("entity"), key)
    named = _gender(F.col("entity")).isNotNull()
    entry = F.struct(F.when(named, _normal(F.col("entity"))).otherwise(F.col("entity")).alias("entity"), F.when(named, _untitled(F.col("surrogate"))).otherwise(F.col("surrogate")).alias("surrogate"))
    known = spelled.join(table, "entity").groupBy("id").agg(F.map_from_entries(F.collect_set(entry)).alias("new"), F.max(named).alias("names"))
    whole = rows.select(F.col("doc_id").alias("own"), F.struct(*(F.col(c) for c in docs.columns)).alias("row")).join(known, F.col("own").eqNullSafe(F.col("id")))
    text = F.col("row")["text"]
    plain = lambda entity: F.element_at("new", entity)
    new = F.when(F.col("names"), _replaced(text, f"{ENTITY}|{NAME_WORD}", lambda x: F.coalesce(plain(x), _renamed(x, F.col("new"))))).otherwise(_replaced(text, ENTITY, plain))
    replaced = whole.select(*((new if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
    return docs.where(~private).unionByName(replaced)
