"""Surrogates for personal data and secrets.

Email addresses, IPv4 addresses, phone and card numbers, account numbers, long
hexadecimal secrets and names after a title are replaced by made-up values of the
same type. A surrogate follows from a secret key and the value, so a value has the
same one wherever it occurs, and it keeps the value's format: digits stand for
digits, small letters for small letters, punctuation stays. Names keep gender and
script: ``Mrs Jones`` becomes another woman's name in Latin letters.

Short formats leave little room, so two values may get one surrogate, or a
surrogate may be a value that really occurs. Both are looked for over all
entities of the corpus, and the values concerned are drawn again until each has a
surrogate of its own that occurs nowhere. After several draws the format gives
way and the surrogate gets longer.

Texts without any such value are passed through unchanged and unmoved. NULL and
empty texts stay as they are. Rows may repeat and get the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import materialize
from starforge.sources.tables import read_table

# Titles that tell a gender, and the patterns of each type, tried in this order.
_WOMAN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа"
_MAN = "Mr|Herr|Monsieur|Señor|Sr|Господин|господин"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "secret": r"(?<![A-Za-z0-9])(?=[a-f]{0,26}\d)[0-9a-f]{32,}(?![A-Za-z0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "name": rf"(?<![\p{{L}}])(?:{_WOMAN}|{_MAN})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(PATTERNS.values())

# All patterns but those of addresses and names start with, or soon have, a digit
# and five more such characters: much cheaper to look for.
_SIGN = r"\d[\dA-Za-z. (-]{5}"

# Given names and the syllables of family names, per script.
_NAMES = {
    "latin": {"woman": "Anna Clara Eva Ida Julia Laura Maria Nora", "man": "Adam David Emil Hugo Jonas Leo Martin Paul",
              "syllables": "bar del fen gar hol kam lin mor nes pol ras sel tam ver wen zor"},
    "cyrillic": {"woman": "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
                 "man": "Антон Борис Иван Лев Максим Олег Павел Юрий",
                 "syllables": "бар вел гор дан зим кам лин мор нес пол рас сел там фед хол чер"},
}
_HEX_DIGITS = 64


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """A number drawn from three hex digits of a digest, from ``at`` on, cyclically."""
    place = (at if isinstance(at, Column) else F.lit(at)) * 3 % (_HEX_DIGITS - 3) + 1
    return (F.conv(F.substring(digest, place, F.lit(3)), 16, 10).cast("int") % below).cast("int")


def _letter(digest: Column, at: Column, letters: str) -> Column:
    return F.substring(F.lit(letters), _number(digest, at, len(letters)) + 1, F.lit(1))


def _same_format(value: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Each digit and letter replaced by another of its kind."""
    drawn = F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), _letter(digest, i, "0123456789")).when(
        c.rlike(r"\p{Lu}"), _letter(digest, i, letters.upper())).when(
        c.rlike(r"\p{L}"), _letter(digest, i, letters)).otherwise(c))
    return F.array_join(drawn, "")


def _name(value: Column, digest: Column) -> Column:
    """The title with another name of its gender, as many words as before."""
    def drawn(script: dict[str, str]) -> Column:
        given = F.when(value.rlike(f"^(?:{_WOMAN})"), F.split(F.lit(script["woman"]), " ")).otherwise(
            F.split(F.lit(script["man"]), " "))
        syllables = F.split(F.lit(script["syllables"]), " ")
        family = F.initcap(F.concat(*(F.get(syllables, _number(digest, i, 16)) for i in range(1, 5))))
        return F.when(F.size(F.split(value, " ")) > 2, F.concat_ws(" ", F.get(given, _number(digest, 0, 8)), family)
                      ).otherwise(family)

    script = F.when(value.rlike(r"\p{IsCyrillic}+$"), drawn(_NAMES["cyrillic"])).otherwise(drawn(_NAMES["latin"]))
    return F.concat_ws(" ", F.substring_index(value, " ", 1), script)


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a value at the given draw."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)
    room = F.when(attempt > 4, F.substring(digest, F.lit(1), attempt)).otherwise("")
    hex_digits = F.array_join(F.transform(F.sequence(F.lit(0), F.greatest(F.length(value) - 1, F.lit(0))),
                                          lambda i: _letter(digest, i, "0123456789abcdef")), "")
    octets = F.concat_ws(".", *((_number(digest, i, 254) + 1).cast("string") for i in range(4)))
    return (F.when(kind == "email", F.concat(
                _same_format(F.substring_index(value, "@", 1), digest), room, F.lit("@"),
                F.translate(F.substring(digest, 50, 8), "0123456789", "ghijklmnop"), F.lit(".example.com")))
            .when(kind == "ip", octets).when(kind == "secret", hex_digits)
            .when(kind == "name", F.concat(_name(value, digest), F.translate(room, "0123456789", "ghijklmnop")))
            .when(kind == "phone", F.concat(F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0), _same_format(
                F.regexp_replace(value, r"^\+\d{1,3}(?!\d)", ""), digest), F.translate(room, "abcdef", "012345")))
            .otherwise(F.concat(_same_format(value, digest), F.translate(room, "abcdef", "012345"))))


def kind_of(value: Column) -> Column:
    """The first type whose pattern a whole detected value meets."""
    return F.coalesce(*(F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()), F.lit("card"))


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for the distinct ``values``: no two alike, and none that
    is itself among the values."""
    drawn = materialize(values.select("value", kind_of(F.col("value")).alias("kind"), F.lit(0).alias("attempt"))
                        .withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))))
    while True:
        taken = drawn.groupBy("surrogate").agg(F.min(F.struct(-F.col("attempt"), "value")).alias("owner"),
                                               F.count(F.lit(1)).alias("n"))
        real = drawn.select(F.col("value").alias("surrogate"))
        clashes = materialize(taken.where("n > 1").select("surrogate", F.col("owner.value").alias("owner")).unionByName(
            taken.join(real, "surrogate", "left_semi").select("surrogate", F.lit(None).cast("string").alias("owner")))
            .groupBy("surrogate").agg(F.min("owner").alias("owner"), F.max(F.col("owner").isNull()).alias("real")))
        if clashes.isEmpty():
            return drawn.select("value", "surrogate")
        again = F.coalesce(F.col("real") | (F.col("owner") != F.col("value")), F.lit(False))
        attempt = F.col("attempt") + F.when(again, 1).otherwise(0)
        drawn = materialize(drawn.join(clashes, "surrogate", "left").select(
            "value", "kind", attempt.alias("attempt"), F.when(again, surrogate(
                F.col("kind"), F.col("value"), key, attempt)).otherwise(F.col("surrogate")).alias("surrogate")))


def has_personal_data(text: Column) -> Column:
    """True for texts with any value to replace; NULL counts as none."""
    titled = reduce(lambda a, b: a | b, [text.contains(title + sign) for title in f"{_WOMAN}|{_MAN}".split("|")
                                         for sign in (" ", ". ")])
    return F.coalesce((text.contains("@") | text.rlike(_SIGN) | titled) & text.rlike(ANY), F.lit(False))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and ``n_replaced``, how many values
    were replaced. Keep ``key`` secret: who has it can test guesses."""
    names = [c for c in docs.columns if c not in ("n_replaced",)]
    found = F.regexp_extract_all(text_col, F.lit(f"({ANY})"), F.lit(1))
    hit = has_personal_data(F.col(text_col))
    clean = docs.where(~hit).select(*names, F.lit(0).alias("n_replaced"))
    personal = docs.where(hit).select(*names, F.xxhash64(text_col).alias("_text"), found.alias("_values"))

    # Texts that repeat ask for their values once.
    asked = materialize(personal.select("_text", F.explode(F.array_distinct("_values")).alias("value")).distinct())
    surrogates = draw_surrogates(asked.select("value").distinct(), key)
    answers = asked.join(surrogates, "value").groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates"))
    between = F.split(text_col, ANY, -1)
    instead = F.concat(F.transform("_values", lambda v: F.col("_surrogates")[v]), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, b)), "")
    replaced = personal.join(answers, "_text").select(
        *(text.alias(c) if c == text_col else F.col(c) for c in names), F.size("_values").alias("n_replaced"))
    return clean.unionByName(replaced)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
