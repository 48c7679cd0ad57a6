"""Personal data replaced by surrogates of the same kind.

Found are e-mail addresses, IPv4 addresses, phone, card and similar numbers, account numbers
(IBAN), and names behind a title, with all other mentions of such a name in the same document. A
surrogate is drawn by a keyed hash of the entity, so it
can be repeated with the key and not be reversed without it. It keeps

* the kind and format: digits, separators and letter case stay where they were; addresses get
  a domain reserved for examples;
* gender and script: a given name behind "Mrs" becomes another female name, in the same script;
* coreference: one entity has one surrogate in all documents, however it is written;
* distinctness: a surrogate that another entity has, or that is itself found in the
  documents, is drawn again.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.sources.storage import materialize

MALE_TITLES = "Mr|Sir|Herr|Herrn|Monsieur|Señor|Sr|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
OTHER_TITLES = "Dr|Prof|Professor"
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Edgar Felix Gustav Hugo Ivan Jonas Karl Leon Martin Oscar Paul Simon",
    ("female", "latin"): "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Laura Maria Nina Olga Paula Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
    ("female", "cyrillic"): "Алла Белла Вера Галина Дарья Елена Жанна Зоя Ирина Лидия Мария Нина Ольга Полина Софья Юлия",
}
SURNAME_PARTS = {
    "latin": "bar cor den fal gan hol kal lor men nor pel ras sel tor van wil",
    "cyrillic": "бар вол гор дан зар кол лар мор нов пол рас сол тар фил чер шан",
}
#: Attempts for which the format is kept as it is; later ones add a character each.
SAME_LENGTH = 8

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
#: A capital and letters of any case, with more such parts behind an apostrophe or hyphen.
_NAME = r"\p{Lu}(?:[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+|['’]\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+)"
#: A title, and the names and initials behind it.
TITLED = (
    rf"{_EDGE}(?:({MALE_TITLES})|({FEMALE_TITLES})|(?:{OTHER_TITLES}))\.? "
    rf"((?:\p{{Lu}}\. ?)*+{_NAME}(?: (?:\p{{Lu}}\. ?)*+{_NAME})*+)"
)
ENTITY = "|".join(
    [
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:'[A-Za-z0-9._%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        rf"{_EDGE}(?<!\d\.)(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\.?\d){_END}",
        rf"{_EDGE}[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?{_END}",
        rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}{_END}",
        rf"(?:\(\d{{3}}\) ?|{_EDGE}\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}{_END}",
        rf"{_EDGE}\d{{3}}-\d{{2}}-\d{{4}}{_END}",
        rf"{_EDGE}\d{{4}}(?:[ -]?\d{{4}}){{2}}(?:[ -]?\d{{1,4}}){{1,2}}{_END}",
    ]
)


def _titled_names(text: str) -> Column:
    """Structs (kind, value) of the names behind titles: given names and, last, a surname."""
    group = lambda n: F.regexp_extract_all(text, F.lit(TITLED), F.lit(n))
    found = F.arrays_zip(*[group(n).alias(name) for n, name in enumerate(["male", "female", "names"], 1)])

    def split(x: Column) -> Column:
        given = F.when(x["male"] != "", "male").when(x["female"] != "", "female").otherwise("given")
        names = F.regexp_extract_all(x["names"], F.lit(_NAME), F.lit(0))
        return F.transform(
            names, lambda n, i: F.struct(F.when(i == F.size(names) - 1, "surname").otherwise(given).alias("kind"), n.alias("value"))
        )

    return F.flatten(F.transform(found, split))


def _entities(text: str) -> Column:
    """Structs (kind, value) of all entities of a text but names."""

    def kind(x: Column) -> Column:
        return (
            F.when(x.contains("@"), "email")
            .when(x.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(x.rlike("^[A-Z]"), "account")
            .otherwise("number")
        )

    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    return F.transform(found, lambda x: F.struct(kind(x).alias("kind"), x.alias("value")))


def _canonical(kind: Column, value: Column) -> Column:
    """The form that all ways to write an entity share."""
    return (
        F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
        .when(kind == "account", F.regexp_replace(value, " ", ""))
        .otherwise(F.lower(value))
    )


def _draw(stream: Column, i: Column | int, n: Column | int) -> Column:
    """The i-th number below n of a stream of hexadecimal digits."""
    byte_pairs = F.substring(stream, (F.lit(i) % 30) * 4 + 1, F.lit(4))
    return (F.conv(byte_pairs, 16, 10).cast("int") % n).cast("int")


def _swapped(text: Column, stream: Column, keep: int = 0) -> Column:
    """Every letter or digit behind the first `keep` ones replaced by one of its class."""

    def swap(c: Column, i: Column) -> Column:
        digit, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        pick = lambda letters: F.substring(F.lit(letters), _draw(stream, i, len(letters)) + 1, F.lit(1))
        return (
            F.when(i < keep, c)
            .when(c.between("0", "9"), pick(digit))
            .when(c.between("a", "z"), pick(lower))
            .when(c.between("A", "Z"), pick(upper))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, "(?!^)"), swap), "")


def _surrogate(key: str, attempt: int) -> Column:
    """A surrogate for columns kind and canonical."""
    kind, value = F.col("kind"), F.col("canonical")
    stream = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(attempt)), 512)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    more = max(0, attempt - SAME_LENGTH + 1)
    longer = F.concat(value, F.lit("0" * more))

    def listed(words: str, place: int) -> Column:
        options = F.array(*[F.lit(w) for w in words.split()])
        return F.element_at(options, _draw(stream, place, len(words.split())) + 1)

    def given(gender: str) -> Column:
        parts = range(1 + attempt)
        name = lambda script: F.concat_ws("-", *[listed(GIVEN[gender, script], i) for i in parts])
        return F.when(cyrillic, name("cyrillic")).otherwise(name("latin"))

    surname = lambda script: F.initcap(F.concat(*[listed(SURNAME_PARTS[script], i) for i in range(3 + attempt)]))
    local, site = F.substring_index(longer, "@", 1), F.substring_index(value, "@", -1)
    host = F.when(F.substring_index(site, ".", 1) != site, F.substring_index(site, ".", 1)).otherwise("mail")
    email = F.concat(
        _swapped(local, stream), F.lit("0" * more), F.lit("@"), _swapped(host, F.reverse(stream)),
        F.lit(".example."), listed("com net org", 29),
    )
    octets = [(_draw(stream, i, 254) + 1).cast("string") for i in range(4)]
    return (
        F.when(kind == "male", given("male"))
        .when(kind == "female", given("female"))
        .when(kind == "given", F.when(_draw(stream, 28, 2) == 0, given("male")).otherwise(given("female")))
        .when(kind == "surname", F.when(cyrillic, surname("cyrillic")).otherwise(surname("latin")))
        .when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "account", _swapped(longer, stream, keep=2))
        .otherwise(_swapped(longer, stream, keep=1))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) for distinct (kind, canonical), with distinct surrogates."""
    entities = materialize(entities.select("kind", "canonical").distinct(), "entities")
    real = entities.select("kind", F.col("canonical").alias("drawn"))
    waiting, taken, attempt = entities, None, 0
    while not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt))
        drawn = drawn.withColumn("drawn", _canonical(F.col("kind"), F.col("surrogate")))
        drawn = drawn.join(real, ["kind", "drawn"], "left_anti")
        if taken is not None:
            drawn = drawn.join(taken, ["kind", "drawn"], "left_anti")
        won = drawn.groupBy("kind", "drawn").agg(F.min(F.struct("canonical", "surrogate")).alias("w"))
        won = materialize(won.select("kind", "drawn", "w.*"), "surrogates")
        waiting = materialize(waiting.join(won, ["kind", "canonical"], "left_anti"), "entities")
        taken = won if taken is None else taken.unionByName(won)
        attempt += 1
    return entities.withColumn("surrogate", F.lit("")) if taken is None else taken.drop("drawn")


def _written(kind: Column, value: Column, surrogate: Column) -> Column:
    """A surrogate in the way its entity is written here: its separators and letter case."""
    place = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, c: Column) -> Column:
        fills = c.rlike("[A-Z0-9]")
        char = F.when(fills, F.substring(surrogate, done["next"], F.lit(1))).otherwise(c)
        return F.struct(
            F.concat(done["text"], char).alias("text"), (done["next"] + fills.cast("int")).alias("next")
        )

    spaced = F.aggregate(
        F.split(value, "(?!^)"), place, put, lambda d: F.concat(d["text"], F.substring(surrogate, d["next"], F.lit(99)))
    )
    return (
        F.when(kind.isin("number", "account"), spaced)
        .when((kind == "email") & (value == F.upper(value)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_replaced): each row's text with surrogates in place of personal data.

    Texts without any stay as they are, and so do null and empty ones. Repeated rows and rows
    without doc_id are replaced like others. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = F.col("text").rlike(ENTITY) | F.col("text").rlike(TITLED)
    hits = docs.where(found).select("row", F.explode(F.concat(_titled_names("text"), _entities("text"))).alias("e"))
    # A word that is both a given name and a surname in a document is one name there.
    hits = hits.groupBy("row", "e.value").agg(F.max("e.kind").alias("kind"))
    hits = hits.withColumn("canonical", _canonical(F.col("kind"), F.col("value")))
    hits = materialize(hits, "entity-rows")
    is_name = F.col("kind").isin("male", "female", "given", "surname")
    written = hits.join(assign_surrogates(hits, key), ["kind", "canonical"]).select(
        "row",
        F.when(is_name, F.col("value")).alias("name"),
        F.struct("value", _written(F.col("kind"), F.col("value"), F.col("surrogate")).alias("surrogate")).alias("pair"),
    )
    maps = materialize(
        written.groupBy("row").agg(
            F.map_from_entries(F.collect_list("pair")).alias("surrogates"), F.collect_list("name").alias("names")
        ),
        "surrogates-by-row",
    )
    # Addresses and numbers come first, so that a name inside an address is no mention.
    mentions = F.concat(F.lit(f"{ENTITY}|{_EDGE}(?:"), F.array_join("names", "|"), F.lit(f"){_END}(?!@)"))
    pattern = F.when(F.size("names") > 0, mentions).otherwise(ENTITY)
    texts = docs.where(found).join(maps, "row").withColumn("pattern", pattern).select(
        "doc_id",
        F.split("text", F.col("pattern")).alias("gaps"),
        F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), lambda e: F.element_at("surrogates", e)).alias("new"),
    )
    joined = F.zip_with("gaps", "new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    replaced = texts.select("doc_id", F.array_join(joined, "").alias("text"), F.size("new").cast("long").alias("n_replaced"))
    others = docs.where(~F.coalesce(found, F.lit(False)))
    return replaced.unionByName(others.select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")))
