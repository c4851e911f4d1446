"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import table_path

EMAIL = r"[\w.+-]{1,64}@[\w-]++(?:\.[\w-]++)++"  # possessive: a domain of any length takes no stack
IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]|\.\d)"
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
CARD = r"(?!00\d+[ -])\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)"
# Groups of any length after a plus, a leading 0 or an area code in brackets; a single digit is a group only between others.
GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])(?=\d\d|\d[ .)-]{1,2}\d\d)"
DIALLED = rf"(?:\+\d|(?=0\d{{1,5}}[ .(-]|\(\d{{1,5}}\))\(?\d)(?:(?:{GAP})?\d){{7,14}}"
# Without such a start only the North American and Indian forms are sure; other groups may be years, amounts or pages, unless a word says what they are.
LOCAL = r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|\d{5} \d{5}"
GROUPS = r"\d{2,5}(?:[ .-]\d{2,5}){1,4}|\d{8,12}"
CUE = r"(?<=(?i:phone|telephone|tel|fax|mobile|cell|call|téléphone|telefon|teléfono|móvil|handy)[.:]{0,2} {0,2})"
END = r"(?!\w|[.-]\d)"
ANY = rf"(?<![\w.@+-])(?:{EMAIL}|{IP}|{DATE}|{IBAN}|{CARD}|(?:{DIALLED}|{LOCAL}|{CUE}(?:{GROUPS})){END})"
PHONE = rf"(?:{DIALLED}|{LOCAL}|{GROUPS}){END}"

DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROUNDS = 8
# The days of 400 Gregorian years, counted from FIRST_DAY, are 27 * 5,411.
FIRST_DAY, DAY_RADICES = "1800-01-01", (27, 5411)


def chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def feistel(values: Column, radices: Column, key: str) -> Column:
    """A keyed one-to-one mapping of number arrays: values[i] stays below radices[i].

    Each round moves every second value by a keyed hash of the others, so that undoing the
    rounds in reverse order undoes the mapping.
    """

    def turn(now: Column, r: Column) -> Column:
        fixed = F.array_join(F.transform(F.filter(now, lambda _, i: i % 2 != r % 2), lambda v: v.cast("string")), ",")

        def move(v: Column, i: Column) -> Column:
            hashed = F.sha2(F.concat_ws("|", F.lit(key), r.cast("string"), i.cast("string"), fixed, F.lit(key)), 256)
            step = F.conv(F.substring(hashed, 1, 12), 16, 10).cast("long")
            return F.when(i % 2 == r % 2, (v + step) % F.get(radices, i)).otherwise(v)

        return F.transform(now, move)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, turn)


def permute(text: Column, key: str) -> Column:
    """The text with digits moved among digits and letters among letters of their case; all else stays."""

    def alphabet(c: Column) -> Column:
        kinds = F.when(c.between("0", "9"), DIGITS).when(c.between("A", "Z"), CAPITALS)
        return kinds.when(c.between("a", "z"), SMALL).otherwise(c)

    kinds = F.transform(chars(text), alphabet)
    places = F.zip_with(chars(text), kinds, lambda c, kind: F.instr(kind, c).cast("long") - 1)
    moved = feistel(places, F.transform(kinds, lambda kind: F.length(kind).cast("long")), key)
    return F.array_join(F.zip_with(kinds, moved, lambda kind, v: kind.substr(v.cast("int") + 1, F.lit(1))), "")


def refill(shape: Column, symbols: Column) -> Column:
    """`shape` with its letters and digits replaced, in order, by those of `symbols`."""
    before = lambda i: F.length(F.regexp_replace(shape.substr(F.lit(1), i + 1), "[^A-Za-z0-9]", ""))
    return F.array_join(F.transform(chars(shape), lambda c, i: F.when(c.rlike("[A-Za-z0-9]"), symbols.substr(before(i), F.lit(1))).otherwise(c)), "")


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes payload + digit pass the Luhn test."""
    parts = F.transform(chars(F.reverse(payload)), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int")))
    return ((10 - F.aggregate(parts, F.lit(0), lambda a, x: a + x) % 10) % 10).cast("string")


def mod97(text: Column) -> Column:
    """The remainder by 97 of an account number in which A to Z stand for 10 to 35."""

    def add(a: Column, c: Column) -> Column:
        v = F.instr(F.lit(DIGITS + CAPITALS), c) - 1
        return (a * F.when(v < 10, 10).otherwise(100) + v) % 97

    return F.aggregate(chars(text), F.lit(0), add)


def card(m: Column, key: str) -> tuple[Column, Column]:
    number = digits(m)
    payload = number.substr(F.lit(1), F.length(number) - 1)
    new = permute(payload, key)
    return luhn_digit(payload) == F.right(number, F.lit(1)), refill(m, F.concat(new, luhn_digit(new)))


def iban(m: Column, key: str) -> tuple[Column, Column]:
    plain = F.replace(m, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), plain.substr(F.lit(5), F.length(plain))
    new = permute(account, key)
    check = F.lpad((98 - mod97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    return mod97(F.concat(account, F.left(plain, F.lit(4)))) == 1, refill(m, F.concat(country, check, new))


def date(m: Column, key: str) -> tuple[Column, Column]:
    day_first = F.try_to_timestamp(m, F.lit("dd/MM/yyyy")).isNotNull()
    slashed = lambda f: F.when(day_first, f("dd/MM/yyyy")).otherwise(f("MM/dd/yyyy"))
    form = lambda f: F.when(m.rlike("^....-"), f("yyyy-MM-dd")).when(m.contains("/"), slashed(f)).otherwise(f("dd.MM.yyyy"))
    day = form(lambda pattern: F.to_date(F.try_to_timestamp(m, F.lit(pattern))))
    since = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    large, small = DAY_RADICES
    moved = feistel(F.array(F.floor(since / small), since % small), F.array(F.lit(large).cast("long"), F.lit(small).cast("long")), key)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(moved, F.lit(0)) * small + F.get(moved, F.lit(1))).cast("int"))
    return since.between(0, large * small - 1), form(lambda pattern: F.date_format(new, pattern))


def ip(m: Column, key: str) -> tuple[Column, Column]:
    octets = F.transform(F.split(m, "[.]"), lambda o: o.cast("long"))
    moved = feistel(octets, F.array_repeat(F.lit(256).cast("long"), 4), key)
    return F.forall(octets, lambda o: o < 256), F.array_join(F.transform(moved, lambda o: o.cast("string")), ".")


def email(m: Column, key: str) -> tuple[Column, Column]:
    return F.lit(True), F.concat(permute(F.substring_index(m, "@", 1), key), F.lit("@"), F.substring_index(m, "@", -1))


def phone(m: Column, key: str) -> tuple[Column, Column]:
    """Digits are moved apart from their punctuation, so a number has one pseudonym in every way of writing it.

    The first digit of a country code stays, also after 00, as does a leading 0.
    """
    number = digits(m)
    start = F.when(m.startswith("+"), F.left(number, F.lit(1))).otherwise(F.regexp_extract(number, "^(00.|0)?", 0))
    sure = m.rlike(f"^(?:{DIALLED}|{LOCAL})$")  # longer groups of digits are found as cards, without a word before them
    return F.length(number).between(8, F.when(sure, 15).otherwise(12)), refill(m, F.concat(start, permute(number.substr(F.length(start) + 1, F.length(number)), key)))


KINDS: dict[str, tuple[str, Callable[[Column, str], tuple[Column, Column]]]] = {
    "email": (EMAIL, email),
    "ip": (IP, ip),
    "date": (DATE, date),
    "iban": (IBAN, iban),
    "card": (CARD, card),
    "phone": (PHONE, phone),
}


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with every personal value in the text replaced by its pseudonym under `key`.

    E-mail addresses (their local part), IP addresses, dates, bank accounts, payment cards and
    phone numbers (8 to 15 digits, after a plus or in groups) are found by form and validated:
    octets, calendar, check digits. A date with slashes has the month first where it can't have
    the day first. A pseudonym is valid too and has the same length and punctuation. Under one key
    equal values get equal pseudonyms and different values of one format different ones, so
    records stay linked. Values that fail their test stay.

    A phone number is known by a plus, a leading 0, an area code in brackets, the North American
    or Indian form, or a word like "tel" before it; other grouped digits are left alone.

    Two columns are added, or replaced where the table has them: `pii_kinds`, the kinds found,
    in order, and `pii_count`. A null text stays null and counts 0; everything else is kept as is.
    An empty key is an error: anybody could undo the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def replaced(m: Column) -> Column:
        out = None
        for name, (pattern, kind) in KINDS.items():
            valid, new = kind(m, f"{key}/{name}")
            hit = F.when(valid, F.struct(F.lit(name).alias("kind"), new.alias("value")))
            condition = m.rlike(f"^(?:{pattern})$")
            if name == "card":
                condition &= valid
            out = F.when(condition, hit) if out is None else out.when(condition, hit)
        return F.coalesce(out, F.struct(F.lit(None).cast("string").alias("kind"), m.alias("value")))

    text = F.col(text_col)
    kept = documents.withColumn("_pii_found", F.when(text.rlike("[0-9@]"), F.transform(F.regexp_extract_all(text, F.lit(ANY), 0), replaced)))
    joined = F.array_join(F.zip_with(F.split(text, ANY), F.col("_pii_found.value"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    kinds = F.filter(F.coalesce(F.col("_pii_found.kind"), F.array().cast("array<string>")), lambda k: k.isNotNull())
    return (
        kept.withColumn(text_col, F.when(F.size("_pii_found") > 0, joined).otherwise(text))
        .withColumn("pii_kinds", kinds)
        .withColumn("pii_count", F.size("pii_kinds"))
        .drop("_pii_found")
    )


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their personal values: doc_id, text, and what was replaced.

    The key is `spark.riskflow.pseudonymKey`. Without it the run takes a random one, so that its
    pseudonyms can't be undone, nor linked to those of other runs.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return pseudonymise(documents, key=spark.conf.get("spark.riskflow.pseudonymKey", None) or secrets.token_hex(32))
