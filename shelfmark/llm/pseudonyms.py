"""Keyed pseudonyms that keep their format, for personal data in texts.

A value found in a text becomes a short array of symbols, each with a radix of its
own: decimal digits, address octets, letters.  A Feistel network keyed with a
secret permutes all arrays of that shape.  The same value therefore becomes the
same pseudonym in every document, two values never share one, and what
was a valid number or date still is.  Everything is a Spark SQL expression.

Replaced are:

- payment card numbers of 13 to 19 digits that pass the Luhn check, also between
  other numbers (the first digit stays, the check digit is made anew);
- telephone numbers in international format (the country code stays), and
  telephone and social security numbers as 415-555-0134 and 078-05-1120;
- IPv4 addresses whose octets are all in range;
- calendar dates from 1801 on, as 2024-02-29, 29.02.2024, 29/02/2024 or 02/29/2024 (the
  century, counted from years that end in 01, stays);
- hexadecimal keys of 32 digits or more, in lower, upper or mixed case;
- the part before the @ of e-mail addresses (letter for letter, digit for digit).

Numbers that fail their check are left alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# 100 years with 25 leap days: 75 times 487 days.
CENTURY_DAYS, DATE_RADICES = 36525, (75, 487)
FIRST_DAY = "1901-01-01"

# A domain has 127 labels at most.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.){1,126}[A-Za-z]{2,}"
HEX_KEY = r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
PHONE = r"(?:\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9])"
# Telephone and social security numbers as written in North America.
NATIONAL = r"(?<![0-9-])[0-9]{3}-(?:[0-9]{3}|[0-9]{2})-[0-9]{4}(?![0-9]|-[0-9])"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9]|[./-][0-9])"
# Groups of digits, 13 digits or more in all, up to a value of another kind.
GROUP = r"[0-9]++(?!\.[0-9])"
NUMBERS = rf"(?<![0-9+])(?<![0-9][.-])(?=(?:[0-9][ -]?){{12}}[0-9]){GROUP}(?:(?:-| (?!{EMAIL}|{HEX_KEY}|{DATE})){GROUP})*+"
# Most cards have so many digits for their first ones.
USUAL_CARD = r"^(?:(?:2[2-7]|35|[4-6][0-9])[0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12})$"
# How the digits of a card are grouped: not at all, 4-4-4-4, 4-4-4-4-3, 4-6-5 or 4-6-4.
CARD_LAYOUT = r"^(?:[0-9]+|[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|3[0-9]{3}([ -])[0-9]{6}\2[0-9]{4,5})$"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX_DIGITS = ("0123456789abcdef", "0123456789ABCDEF")
# Long keys are permuted in parts of 128 digits, the last of up to 255.
KEY_PART = ".{128}(?=.{128})|.+"
ANY = "|".join(f"(?:{pattern})" for pattern in (EMAIL, HEX_KEY, PHONE, NATIONAL, DATE, IP, NUMBERS))


def bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def permuted(symbols: Column, radices: Column, key: str, kind: str) -> Column:
    """The keyed permutation of an array of numbers, each below its radix.

    Every round shifts the symbols at even, or odd, places by hashes of all the others.
    """

    def in_rounds(radices: Column) -> Column:
        def one_round(values: Column, number: Column) -> Column:
            turn = number % 2
            joined = F.array_join(F.filter(values, lambda v, i: i % 2 != turn).cast("array<string>"), ",")

            def shifted(value: Column, i: Column, others: Column) -> Column:
                word = F.concat_ws("|", F.lit(key), F.lit(kind), number, i, F.size(values), others)
                shift = F.conv(F.substring(F.sha2(word, 256), 1, 12), 16, 10).cast("long")
                return F.when(i % 2 == turn, (value + shift) % F.get(radices, i)).otherwise(value)

            return bound(joined, lambda others: F.transform(values, lambda value, i: shifted(value, i, others)))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols.cast("array<long>"), one_round)

    return bound(radices, in_rounds)


def respelled(text: Column, alphabets: tuple[str, ...], key: str, kind: str, keep: Column | int = 0) -> Column:
    """``text`` with its characters permuted, each within the first alphabet that has it.

    The first ``keep`` characters, and those of no alphabet, stay.
    """

    def alphabet(character: Column, i: Column) -> Column:
        found = [F.when((i >= keep) & F.contains(F.lit(a), character), F.lit(a)) for a in alphabets]
        return F.coalesce(*found, character)  # alone in its alphabet, a character can't change

    characters = F.filter(F.split(text, ""), lambda c: c != "")
    own = F.transform(characters, alphabet)
    places = F.zip_with(characters, own, lambda c, a: F.position(c, a) - 1)
    changed = permuted(places, F.transform(own, F.length), key, kind)
    return F.array_join(F.zip_with(own, changed, lambda a, v: F.substring(a, v.cast("int") + 1, F.lit(1))), "")


def key_pseudonym(value: Column, key: str) -> Column:
    """A hexadecimal key for another; spelt in another case, it is the same number still."""
    parts = F.regexp_extract_all(value, F.lit(KEY_PART), F.lit(0))

    def spelt(alphabets: tuple[str, ...]) -> Column:
        return F.array_join(F.transform(parts, lambda part: respelled(part, alphabets, key, "key")), "")

    # In mixed case, digits may become lower-case letters.
    return F.when(value.rlike("[a-f]"), spelt(HEX_DIGITS)).otherwise(spelt(HEX_DIGITS[1:]))


def luhn_sum(number: Column, first_weight: int) -> Column:
    """Sum of the digits, from the right with weights 1 and 2 in turn, modulo 10."""
    digits = F.filter(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda c: c != "")

    def weighted(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (F.lit(1) + (i + first_weight - 1) % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b) % 10


def card_pseudonym(number: Column, key: str) -> Column:
    body = respelled(F.substring(number, F.lit(1), F.length(number) - 1), (DIGITS,), key, "card", keep=1)
    check = (10 - luhn_sum(body, first_weight=2)) % 10
    return F.concat(body, check.cast("string"))


def with_card_pseudonyms(numbers: Column, key: str) -> Column:
    """A match of ``NUMBERS`` with each card number in it replaced.

    A card number is a row of whole groups as on a card that has the digits and
    passes the check.  Where two overlap, the one of a usual length goes first, then the earlier.
    """

    def card_at(parts: Column, i: Column) -> Column:
        """Where the card number that begins with part ``i`` ends; null if none does."""
        ends = F.sequence(i + 1, F.least(i + 9, F.size(parts)), F.lit(2))  # a blank or hyphen between groups
        rows = F.transform(ends, lambda end: F.struct(end.alias("end"), F.array_join(F.slice(parts, i + 1, end - i), "").alias("digits")))
        rows = F.filter(rows, lambda r: r["digits"].rlike(CARD_LAYOUT))
        rows = F.transform(rows, lambda r: F.struct(r["end"].alias("end"), F.regexp_replace(r["digits"], "[ -]", "").alias("digits")))
        valid = F.filter(rows, lambda r: F.length(r["digits"]).between(13, 19) & (luhn_sum(r["digits"], first_weight=1) == 0))
        ranked = F.transform(valid, lambda r: F.struct(r["digits"].rlike(USUAL_CARD).alias("usual"), r["end"].alias("end"), i.alias("start")))
        return F.array_max(ranked)

    def replaced(parts: Column, cards: Column) -> Column:
        def text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(parts, start + 1, end - start), "")

        def add(done: Column, card: Column) -> Column:
            pseudonym = bound(text(card["start"], card["end"]), lambda number: card_pseudonym(number, key))
            more = F.concat(done["text"], text(done["end"], card["start"]), pseudonym)
            return F.when(card["start"] < done["end"], done).otherwise(F.struct(card["end"].alias("end"), more.alias("text")))

        start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
        return F.aggregate(cards, start, add, lambda done: F.concat(done["text"], text(done["end"], F.size(parts))))

    def chosen(cards: Column) -> Column:
        """Without those that run into a later one of a usual length."""
        following = lambda i: F.slice(cards, i + 2, 18)
        runs_into = lambda card, i: F.exists(following(i), lambda c: c["usual"] & (c["start"] < card["end"]))
        return F.filter(cards, lambda card, i: card["usual"] | ~runs_into(card, i))

    def in_parts(parts: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 0)
        found = F.filter(F.transform(places, lambda i: card_at(parts, i)), lambda card: card.isNotNull())
        return bound(found, lambda cards: replaced(parts, chosen(cards)))

    return bound(F.regexp_extract_all(numbers, F.lit("[0-9]+|[ -]"), F.lit(0)), in_parts)


def address_pseudonym(address: Column, key: str) -> Column:
    octets = F.split(address, "\\.").cast("array<int>")
    changed = permuted(octets, F.transform(octets, lambda _: F.lit(256)), key, "address")
    return F.when(F.forall(octets, lambda o: o < 256), F.array_join(changed.cast("array<string>"), "."))


def date_pseudonym(text: Column, key: str) -> Column:
    found = []
    for pattern in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.try_to_date(text, pattern)
        since = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        within = F.pmod(since, F.lit(CENTURY_DAYS))
        symbols = F.array(F.floor(within / DATE_RADICES[1]), within % DATE_RADICES[1])
        changed = permuted(symbols, F.array(*map(F.lit, DATE_RADICES)), key, "date")
        number = F.get(changed, F.lit(0)) * DATE_RADICES[1] + F.get(changed, F.lit(1))
        other = F.date_add(day, (number - within).cast("int"))
        separator = text.contains(pattern.strip("yMd")[0])
        found.append(F.when(separator & F.year(day).between(1801, 9800), F.date_format(other, pattern)))
    return F.coalesce(*found)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; null if it fails its check."""
    name = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    code = F.length(F.regexp_extract(value, r"^(\+[0-9]{1,3})?", 0))
    return (
        F.when(value.contains("@"), F.concat(respelled(name, (DIGITS, LOWER, UPPER), key, "name"), F.lit("@"), domain))
        .when(value.rlike(r"^[+(]"), respelled(value, (DIGITS,), key, "phone", keep=code))
        .when(value.rlike(f"^{NATIONAL}$"), respelled(value, (DIGITS,), key, "phone"))
        .when(value.rlike(f"^{HEX_KEY}$"), key_pseudonym(value, key))
        .when(value.rlike(f"^(?:{IP})$"), address_pseudonym(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), date_pseudonym(value, key))
        .otherwise(with_card_pseudonyms(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in column ``text`` replaced; all else is as it was.

    Null and empty texts stay so.  Rows are treated one by one, so repeated rows stay equal.
    """
    whole = F.col(text)
    found = F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))
    replaced = F.transform(found, lambda value: F.coalesce(pseudonym(value, key), value))
    between = F.split(whole, ANY, -1)
    joined = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Every pattern needs a digit or an @, which most texts don't have.
    return docs.withColumn(text, F.when(whole.rlike("[0-9@]"), joined).otherwise(whole))
