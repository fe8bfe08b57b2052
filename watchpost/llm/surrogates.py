"""Personal data replaced by keyed surrogates of the same type and format.

E-mail addresses, phone, card and other numbers, IP addresses, keys, passwords
and names with a title are found by pattern. A person named once with title and
full name is also found where the document goes on without the title. The same entity gets the same
surrogate in every document, however it is written, and different entities get
different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.session import materialize

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|г-жа|госпожа"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|г-н|господин"
FEMALE_NAMES = ["Alice", "Berta", "Clara", "Diana", "Elena", "Frida", "Greta", "Helen",
                "Irene", "Julia", "Karin", "Laura", "Marta", "Nadia", "Petra", "Rosa"]
MALE_NAMES = ["Aaron", "Bruno", "Carlo", "David", "Emil", "Felix", "Georg", "Henri",
              "Ivan", "Jonas", "Karl", "Lukas", "Martin", "Nils", "Oskar", "Paul"]
FEMALE_NAMES_CYRILLIC = ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга",
                         "Алла", "Галина", "Жанна", "Лариса", "Полина", "Раиса", "Софья", "Юлия"]
MALE_NAMES_CYRILLIC = ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел",
                       "Артём", "Глеб", "Егор", "Илья", "Кирилл", "Никита", "Роман", "Степан"]
SYLLABLES = ["ba", "do", "fe", "gi", "ka", "lo", "me", "ni", "po", "ra", "se", "ti", "vo", "wa", "zu", "ru"]
SYLLABLES_CYRILLIC = ["ба", "до", "фе", "ги", "ка", "ло", "ме", "ни", "по", "ра", "се", "ти", "во", "ву", "зу", "ру"]

# Each pattern starts with a test that fails at once in most places, as it is tried at every character.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
# Three groups with or without a country code, a country code and any groups, or ten digits in pairs at the end.
PHONE = (r"(?=[+(\d])(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]?\d{3,4}"
         r"|\+[1-9](?:[ .()/-]{0,2}\d){7,14}|(?:\(\d{3}\)|\d{3})[ .-]\d{3}(?:[ .-]\d\d){2}|0\d(?:[ .-]\d\d){4})(?!\d)")
PLAIN_PHONE = r"(?=\d)(?<![\w+]|\d\.)\d{10}(?!\w|\.\d)"
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ID_NUMBER = r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?=\d)(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])"
ACCESS_KEY = r"AKIA(?<!\wAKIA)[0-9A-Z]{16}(?!\w)"
SECRET = r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api_key)["']? {0,2}[=:] {0,2}["']?)(?=[_/+-]*[A-Za-z0-9])[A-Za-z0-9_/+-]{8,}"""
PERSON = rf"(?=[FHMSг])(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
ENTITY = "|".join([EMAIL, IP, PHONE, ID_NUMBER, CARD, PLAIN_PHONE, ACCESS_KEY, SECRET, rf"(?<!\p{{L}}){PERSON}"])
# No entity spans two lines, and every line with one matches this.
HINT = rf"[0-9@]|AKIA|(?=[APSTapst])(?i:password|passwd|secret|token|api_key)[\"' =:]|(?:{FEMALE_TITLES}|{MALE_TITLES})\.? "


def kind_of(entity: Column) -> Column:
    """Type of a string that `ENTITY` matched."""
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{PERSON}$"), "person")
            .when(entity.rlike(rf"^{IP}$"), "ip").when(entity.rlike(r"^[\d+()/ .-]+$"), "number")
            .otherwise("secret"))


def canonical_entity(entity: Column, kind: Column) -> Column:
    """One form for the ways to write an entity; numbers are compared by all digits of a card or the last ten of others.

    Country codes don't count, nor does the zero that stands for one within a country.
    """
    digits = F.regexp_replace(entity, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(entity, COUNTRY_CODE, ""), r"\D", "")
    national = F.regexp_replace(national, r"^0(?=[1-9]\d{8,9}$)", "")
    return (F.when(kind == "email", F.lower(entity))
            .when(kind == "number", F.when(F.length(digits) > 13, digits).otherwise(F.right(national, F.lit(10))))
            .when(kind == "person", F.regexp_replace(entity, r"^(\S+?)\.? ", "$1 ")).otherwise(entity))


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _word(seed: Column, at: int, words: list[str]) -> Column:
    """One of 8 or 16 words, chosen by a hexadecimal digit of the seed."""
    place = F.conv(F.substring(seed, at, 1), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, words)), place % len(words) + 1)


def _person(entity: Column, key: str, attempt: Column) -> Column:
    """Title, a given name of its gender, and a made-up family name, all in the entity's script.

    Every word has its own seed, so that a family name stays the same with and without a given name.
    A further ``attempt`` makes up another given name, and another family name only where it stands alone.
    """
    words = F.split(entity, " ")
    seed = lambda word, again: F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), word, again), 256)
    full = F.size(words) > 2
    parts = F.struct(
        words[0].alias("title"), full.alias("full"), entity.rlike(r"\p{IsCyrillic}").alias("cyrillic"),
        entity.rlike(rf"^(?:{FEMALE_TITLES})[. ]").alias("female"), attempt.alias("attempt"), seed(F.element_at(words, 2), attempt).alias("given"),
        seed(F.element_at(words, -1), F.when(full, F.lit(0)).otherwise(attempt)).alias("family"))

    def name(p: Column) -> Column:
        part = lambda of, at: F.when(p["cyrillic"], _word(of, at, SYLLABLES_CYRILLIC)).otherwise(_word(of, at, SYLLABLES))
        made_up = lambda of, n: F.initcap(F.concat(*[part(of, at) for at in range(2, 2 + n)]))
        given = (F.when(p["attempt"] > 0, made_up(p["given"], 4))
                 .when(p["cyrillic"] & p["female"], _word(p["given"], 1, FEMALE_NAMES_CYRILLIC))
                 .when(p["cyrillic"], _word(p["given"], 1, MALE_NAMES_CYRILLIC))
                 .when(p["female"], _word(p["given"], 1, FEMALE_NAMES)).otherwise(_word(p["given"], 1, MALE_NAMES)))
        return F.concat_ws(" ", p["title"], F.when(p["full"], given), made_up(p["family"], 6))

    return _bound(parts, name)


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """Surrogate of an entity; another ``attempt`` gives another one.

    Letters and digits are replaced in place by ones drawn from a keyed digest
    of the canonical form. Country codes, the mark of access keys and a card's
    first digit stay. E-mail addresses get a domain reserved for examples. A
    secret may have too few letters for another surrogate of its length, so it
    grows by a letter with every attempt.
    """
    known = _bound(F.struct(entity.alias("entity"), kind_of(entity).alias("kind"), attempt.alias("attempt")), lambda e: F.struct(
        e["entity"].alias("entity"), e["kind"].alias("kind"), e["attempt"].alias("attempt"),
        canonical_entity(e["entity"], e["kind"]).alias("canon")))
    seeded = _bound(known, lambda e: F.struct(
        e.alias("of"), F.sha2(F.concat_ws("|", F.lit(key), e["kind"], e["canon"], e["attempt"]), 256).alias("seed")))
    return _bound(seeded, lambda s: _surrogate(s["of"]["entity"], s["of"]["kind"], s["of"]["canon"], s["of"]["attempt"], s["seed"], key))


def _surrogate(entity: Column, kind: Column, canon: Column, attempt: Column, seed: Column, key: str) -> Column:
    numbers = F.translate(seed, "abcdef", "072583")
    letters = F.translate(seed, "0123456789abcdef", "bcdfghjkmnprstvz")
    chars = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), F.substring(numbers, i % 64 + 1, F.lit(1)))
        .when(c.rlike("[a-z]"), F.substring(letters, i % 64 + 1, F.lit(1)))
        .when(c.rlike("[A-Z]"), F.upper(F.substring(letters, i % 64 + 1, F.lit(1)))).otherwise(c))), "")
    # Digits are counted from the last, so that a number gets the same ones with and without its country code.
    left = lambda i: F.length(F.regexp_replace(F.substring(entity, i + 1, F.length(entity)), r"\D", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike("[0-9]") & (left(i) <= F.least(F.length(canon), F.lit(15))),
        F.substring(numbers, left(i), F.lit(1))).otherwise(c)), "")
    octet = lambda at: F.conv(F.substring(seed, at, 2), 16, 10)
    mail = F.concat(chars(F.substring_index(canon, "@", 1)), F.substring(letters, 50, 6), F.lit("@example.org"))
    return (F.when(kind == "email", mail).when(kind == "number", number)
            .when(kind == "ip", F.concat_ws(".", octet(1), octet(3), octet(5), octet(7)))
            .when(kind == "person", F.regexp_replace(_person(canon, key, attempt), "^([^ ]+)",
                                                     F.when(entity.rlike(r"^\S+\. "), "$1.").otherwise("$1")))
            .when(entity.startswith("AKIA"), F.concat(F.lit("AKIA"), chars(F.substring(entity, 5, 16))))
            .otherwise(F.concat(chars(entity), F.substring(letters, F.lit(1), attempt))))


def _in_line(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(f"({ENTITY})"), 1)


def _entities(text: Column) -> Column:
    return F.flatten(F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(HINT)), _in_line))


def clashing_entities(entities: DataFrame, key: str) -> DataFrame | None:
    """Canonical entities whose first surrogate is taken, with the attempt that is free: ``canon, attempt``.

    ``entities`` has distinct ``canon`` forms. A surrogate is taken if another
    entity has it or if it is itself an entity of the corpus. None if all are free.
    """
    fixed, waiting, attempt = None, entities, 0
    while True:
        tried = waiting.withColumn("attempt", F.lit(attempt)).withColumn("new", surrogate(F.col("canon"), key, F.lit(attempt)))
        tried = tried.withColumn("form", canonical_entity(F.col("new"), kind_of(F.col("new"))))
        known = entities.select(F.col("canon").alias("form"), F.lit(None).cast("string").alias("canon"), F.lit(-1).alias("attempt"))
        holders = known.union(tried.select("form", "canon", "attempt"))
        if fixed is not None:
            settled = fixed.withColumn("new", surrogate(F.col("canon"), key, F.col("attempt")))
            holders = holders.union(settled.select(canonical_entity(F.col("new"), kind_of(F.col("new"))), F.lit(None).cast("string"), "attempt"))
            first = entities.join(fixed, "canon", "left_anti").join(waiting, "canon", "left_anti") \
                .withColumn("new", surrogate(F.col("canon"), key, F.lit(0)))
            holders = holders.union(first.select(canonical_entity(F.col("new"), kind_of(F.col("new"))), F.lit(None).cast("string"), F.lit(0)))
        # The first holder keeps a form; entities of the corpus and settled surrogates come before all others.
        owner = holders.groupBy("form").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("canon").isNull()).alias("taken"), F.min("canon").alias("owner")) \
            .where("n > 1")
        lost = materialize(tried.join(owner, "form").where(F.col("taken") | (F.col("canon") != F.col("owner"))).select("canon"))
        if attempt:
            won = waiting.join(lost, "canon", "left_anti").withColumn("attempt", F.lit(attempt))
            fixed = materialize(won if fixed is None else fixed.union(won))
        if lost.isEmpty():
            return fixed
        waiting, attempt = lost, attempt + 1


def _untitled(text: Column, found: Column, new_name) -> Column:
    """``text`` with the surrogates of persons where their full or family names stand without a title.

    Only persons that the document names in full with a title are known; those
    with a family name alone could be common words. Mentions after a title have
    been replaced before.
    """
    persons = F.array_distinct(F.filter(found, lambda e: e.rlike(rf"^{PERSON}$") & (F.size(F.split(e, " ")) > 2)))
    whole = lambda name: F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(r"(?!\p{L})"))
    words = lambda e, n: F.array_join(F.slice(F.split(e, " "), -n, n), " ")

    def named(done: Column, pair: Column) -> Column:
        old, new = pair["old"], pair["new"]
        return F.regexp_replace(F.regexp_replace(done, whole(words(old, 2)), words(new, 2)), whole(words(old, 1)), words(new, 1))

    pairs = F.transform(persons, lambda e: F.struct(e.alias("old"), new_name(e).alias("new")))
    return F.aggregate(pairs, text, named)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str = "n_replaced") -> DataFrame:
    """The documents with surrogates in ``text`` and the number of replaced entities in ``count_col``.

    All other columns stay. Null texts stay null, with no entity replaced.
    Mentions of a person without a title are replaced but not counted.
    ``key`` makes surrogates repeatable; without it they can't be traced back.
    """
    text = F.col(text_col)
    entity = F.explode(F.array_distinct(_entities(text)))
    canon = lambda e: canonical_entity(e, kind_of(e))
    entities = materialize(docs.select(entity.alias("entity")).select(canon(F.col("entity")).alias("canon")).distinct())
    attempts = clashing_entities(entities, key)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), text.alias("text"), F.col(id_col).alias("id"), _entities(text).alias("found"))
    attempt = lambda e: F.lit(0)
    if attempts is not None:
        # Only documents with such an entity get a map; rows that agree in id and text share it.
        rows = rows.withColumn("row_key", F.sha2(F.concat_ws("|", "id", "text"), 256))
        maps = (rows.select("row_key", F.explode(F.array_distinct(F.transform("found", canon))).alias("canon")).distinct()
                .join(attempts, "canon").groupBy("row_key")
                .agg(F.map_from_entries(F.collect_list(F.struct("canon", "attempt"))).alias("attempts")))
        rows = rows.join(maps, "row_key", "left")
        attempt = lambda e: F.coalesce(F.element_at("attempts", canon(e)), F.lit(0))
    def rewritten(line: Column) -> Column:
        new = F.transform(_in_line(line), lambda e: surrogate(e, key, attempt(e)))
        parts = F.zip_with(F.split(line, ENTITY, -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))
        return F.array_join(F.flatten(parts), "")

    lines = F.transform(F.split("text", "\n"), lambda line: F.when(line.rlike(HINT), rewritten(line)).otherwise(line))
    titled = F.array_join(lines, "\n")
    replaced = F.when(F.size("found") > 0, _untitled(titled, F.col("found"), lambda e: surrogate(e, key, attempt(e)))).otherwise(F.col("text"))
    out = [replaced.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != count_col]
    return rows.select(*out, F.greatest(F.size("found"), F.lit(0)).alias(count_col))
