"""Replace personal data by keyed surrogates of the same type, script and format.

Addresses, phone and card numbers, IP addresses, long hexadecimal secrets and
names after a title are found by one pattern.  Equal entities get equal
surrogates in every document, different entities different ones.  Each part of
a name is an entity, and is also replaced where it stands alone in a document
that has it after a title.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import mark_position, marks, staged, with_mark

# Titles that show a name's gender; surnames differ by gender in Cyrillic.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
    "female": ["Mrs", "Ms", "Frau", "Madame", "Señora", "Госпожа"],
}
# Given names by gender and script.
GIVEN = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas"],
    ("female", "latin"): ["Anna", "Clara", "Diana", "Elena", "Julia", "Laura", "Maria", "Nora"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Олег", "Павел", "Роман", "Юрий"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
}
# Syllables of surnames, and their ends by gender.
SYLLABLES = {"latin": ["bar", "den", "fal", "gor", "hel", "kin", "lor", "mar", "nel", "ros", "sten", "tal", "ver", "wil", "zan", "bek"],
             "cyrillic": ["бар", "вел", "гор", "дан", "зим", "кар", "лев", "мир", "нор", "пет", "род", "сав", "тар", "фед", "чер", "яр"]}
ENDS = {("male", "latin"): "er", ("female", "latin"): "er", ("male", "cyrillic"): "ов", ("female", "cyrillic"): "ова"}

# Repeats are possessive or bounded: a search takes a time in proportion to the
# text, and a stack of fixed depth, whatever the text holds.
ADDRESS = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
HOST_NUMBER = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\p{N}])"
# Card and phone numbers by their digit groups.  The last form takes groups of
# any size, for numbers that fit none of the others.
COUNTRY = r"\+\d{1,3}[ -]?"
FORMATS = [
    r"\d{9,19}", r"\d{4}(?: \d{4}){3}", r"\d{4}(?:-\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}",
    rf"(?:{COUNTRY}|1[ -])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}",
    rf"(?:{COUNTRY}|[78][ -])(?:\(\d{{3}}\) ?|\d{{3}}[ -])\d{{3}}[ -]\d{{2}}[ -]\d{{2}}",
    rf"(?:{COUNTRY}(?:\(0\) ?)?|0)\d(?:[ .-]\d{{2}}){{4}}", rf"{COUNTRY}\d{{3}}(?:[ -]\d{{2}}){{3}}", rf"{COUNTRY}\d{{3}}[ -]\d{{3}}[ -]\d{{3}}",
    rf"(?:{COUNTRY}(?:\(0\) ?)?|0)\d{{2}}[ -]\d{{4}}[ -]\d{{4}}", rf"{COUNTRY}(?:\(0?\d{{1,5}}\)|\d{{1,5}})[ /-]?\d{{5,10}}(?:-\d{{1,5}})?",
    r"\+?\(?\d(?:[ ()/-]{0,2}\d){8,18}",
]
NUMBER = r"(?<![\p{L}\p{N}])(?:" + "|".join(rf"{form}(?![\p{{L}}\p{{N}}]|\.\d)" for form in FORMATS) + ")"
# A capitalised word with inner capitals and apostrophes; hyphens join two of them.
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+){0,4}+(?![\p{L}\p{N}._%+-]{0,64}+@)"
# Lower-case parts of surnames, and degrees, which stay.
SMALL = r"(?:(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|y|(?:Dr|Prof|Ing)\b\.?) |[dl]['’]){0,6}+"
# Parts of a name after its first.
MORE_PARTS = 9
HEAD = r"(?<![\p{L}\p{N}])(?:" + "|".join(t for own in TITLES.values() for t in own) + r")\.? "
NAME = rf"{HEAD}{SMALL}{WORD}(?:(?:(?<=[ .'’-]\p{{Lu}})\.[ -]?|[ -]){SMALL}{WORD}){{0,{MORE_PARTS}}}+"
ENTITY = "|".join([ADDRESS, HOST_NUMBER, SECRET, NUMBER, NAME])
# A part of a name: an initial before another part, or a word.
PART = (r"(?<![\p{L}\p{M}\p{N}])(?:\p{Lu}(?=\.?[ -]?\p{Lu})(?!\p{Lu})|(?!(?:Dr|Prof|Ing)\b)(?!\p{Lu}(?![\p{L}\p{M}'’]))" + WORD + ")")
ONLY_PART = r"^\p{Lu}[\p{L}\p{M}'’]*$"
PIECE = "|".join([ADDRESS, HOST_NUMBER, SECRET, NUMBER, PART])
# Surnames of women that add a letter to those of men.
FEMININE = "(ов|ев|ёв|ин|ын)а$"
ATTEMPTS = 64


def _random(seed: Column, place: Column, below: int) -> Column:
    """A keyed number for one place of a surrogate."""
    return F.pmod(F.xxhash64(seed, place), F.lit(below)).cast("int")


def _pick(choices: list[str], seed: Column, place: int) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _random(seed, F.lit(place), len(choices)) + 1)


def _same_shape(value: Column, seed: Column) -> Column:
    """Digits become digits, letters letters of their case and script; all else stays."""
    def char(c: Column, k: Column) -> Column:
        def letter(first: str, count: int) -> Column:
            return F.char(F.lit(ord(first)) + _random(seed, k, count)) if ord(first) < 128 else F.element_at(
                F.array(*[F.lit(chr(ord(first) + n)) for n in range(count)]), _random(seed, k, count) + 1)
        return (F.when(c.rlike(r"^\d"), letter("0", 10)).when(c.rlike(r"^\p{IsCyrillic}"), letter("а", 32))
                .when(c.rlike(r"^\p{IsGreek}"), letter("α", 17)).when(c.rlike(r"^\p{Lu}"), letter("A", 26))
                .when(c.rlike(r"^\p{L}"), letter("a", 26)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), char), "")


def _number(value: Column, seed: Column) -> Column:
    """A number with the country code of a phone number; a card number with a valid check digit keeps having one."""
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ (-])|\+[17]|\+\d\d|)", 1)
    drawn = F.concat(country, _same_shape(F.substr(value, F.length(country) + 1), seed))

    def digits(number: Column) -> Column:
        return F.regexp_replace(number, r"\D", "")

    def checked(number: Column) -> Column:
        ends = F.array(*[F.lit(str(d)) for d in range(10)])
        body = F.left(number, F.length(number) - 1)
        return F.concat(body, F.filter(ends, lambda end: F.call_function("luhn_check", F.concat(digits(body), end)))[0])

    card = F.length(digits(value)).between(13, 19) & ~value.startswith("+") & F.call_function("luhn_check", digits(value))
    return F.when(card, F.transform(F.array(drawn), checked)[0]).otherwise(drawn)


def _name(value: Column, seed: Column, attempt: int) -> Column:
    """A part of a name in lower case; ``value`` is its kind and the part."""
    out = F.lit(None).cast("string")
    for (gender, script), given in GIVEN.items():
        fits = value.rlike(r" \p{IsCyrillic}") == F.lit(script == "cyrillic")
        more = [_pick(SYLLABLES[script], seed, k) for k in range(2 + attempt)]
        out = F.coalesce(out, F.when(fits & value.startswith("family "), F.concat(*more, F.lit(ENDS["male", script]))),
                         F.when(fits & value.startswith(f"{gender} "), F.lower(F.concat(*more[2:], _pick(given, seed, 99)))))
    return out


def _initials(key: str) -> tuple[str, str]:
    """All capital letters, and the letter that each becomes: another order of those of its script."""
    scripts: dict[str, list[str]] = {}
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c) == "Lu":
            scripts.setdefault("ascii" if c < "\x80" else unicodedata.name(c).split()[0], []).append(c)
    dealt = [sorted(own, key=lambda c: hashlib.sha256(f"{key}:{c}".encode()).digest()) for own in scripts.values()]
    return "".join(map("".join, scripts.values())), "".join(map("".join, dealt))


def _name_parts(name: Column) -> Column:
    """Parts of a titled name that have surrogates: key in the document, entity, and whether a feminine end is added."""
    woman = name.rlike("^(?:" + "|".join(TITLES["female"]) + r")\b")
    rest = F.regexp_replace(name, f"^{HEAD}", "")
    last = F.regexp_extract(rest, r"(?:^|[ .])(?:[dl]['’])?([^ .]*)$", 1)

    def part(word: Column) -> Column:
        low = F.lower(word)
        initial = F.concat(F.lit("initial "), word)
        family = F.concat(F.lit("family "), F.regexp_replace(low, FEMININE, "$1"))
        given = F.concat(F.when(woman, "female ").otherwise("male "), low)
        return F.struct(low.alias("key"), F.when(F.length(word) == 1, initial).when(F.array_contains(F.split(last, "-"), word), family).otherwise(given).alias("value"),
                        (woman & low.rlike(r"^\p{IsCyrillic}")).alias("feminine"))
    return F.transform(F.regexp_extract_all(rest, F.lit(PART), F.lit(0)), part)


def surrogate(value: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity for a secret ``key``; later attempts give others."""
    seed = F.sha2(F.concat(F.lit(f"{key}:{attempt}:"), value), 256)
    local, domain = F.regexp_extract(value, "^([^@]*)", 1), F.regexp_extract(value, "@(.*)$", 1)
    longer = F.left(seed, F.lit(6 * attempt)) if attempt else F.lit("")
    address = F.concat(_same_shape(local, seed), longer, F.lit("@"), F.regexp_replace(domain, r"^.*?([^.]*\.[^.]*)$", "example.org"))
    octets = F.concat_ws(".", *[(_random(seed, F.lit(k), 254) + 1).cast("string") for k in range(4)])
    hexes = F.left(F.repeat(seed, 8), F.length(value))
    return (
        F.when(value.contains("@"), address)
        .when(value.rlike(rf"^(?:{HOST_NUMBER})$"), octets)
        .when(value.rlike("^[0-9a-f]{32,}$"), hexes).when(value.rlike("^[0-9A-F]{32,}$"), F.upper(hexes))
        .when(value.rlike(r"^[\d+(]"), _number(value, seed))
        .otherwise(_name(value, seed, min(attempt, 6)))
    )


def assign(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``value``; none is given twice or is itself an entity.

    The smallest value keeps a surrogate that several draw; the others draw
    again, until none is left.
    """
    done, pending = None, entities
    for attempt in range(ATTEMPTS):
        drawn = staged(pending.select("value", surrogate(F.col("value"), key, attempt).alias("surrogate")), "surrogates")
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value"))
        free = first.join(entities.select(F.regexp_replace("value", "^(?:family|female|male) ", "").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        free = staged(free.select("value", "surrogate"), "surrogates")
        done = free if done is None else done.unionByName(free)
        pending = staged(drawn.select("value").join(free.select("value"), "value", "left_anti"), "pending")
        if pending.isEmpty():
            return done
    raise ValueError(f"entities without a distinct surrogate after {ATTEMPTS} attempts")


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with every detected entity replaced.

    Returns one row per document: ``id_col``, ``text`` and ``n_replaced``.
    ``key`` is secret: without it, surrogates cannot be traced back.  A null
    text stays null, an empty one empty.  Addresses get the domain
    ``example.org``.  A part of a name counts as one replacement, and initials
    are exchanged by the key.  Phone numbers keep their country code and card
    numbers a valid check digit.  A name has at most ten parts.  An empty table gives an empty result; other
    columns are not read.

    Only documents with entities are shuffled, and an entity that occurs in
    many documents is joined, not gathered.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    whole = F.transform(F.array_distinct(F.filter(pieces, lambda p: ~p.rlike(ONLY_PART))), lambda p: F.struct(
        p.alias("key"), p.alias("value"), F.lit(False).alias("feminine")))
    named = F.flatten(F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(NAME), F.lit(0))), _name_parts))
    found = rows.where(F.col("text").rlike(ENTITY)).select("id", F.explode(F.concat(whole, named)).alias("part"))
    # A word that is a given name and a surname in one document has one surrogate there.
    mentions = staged(found.groupBy("id", F.col("part.key").alias("key")).agg(F.min("part").alias("part")).select("id", "part.*"), "mentions")
    entities = staged(mentions.select("value").distinct(), "entities")
    initial = F.col("value").startswith("initial ")
    letters = F.translate(F.right("value", F.lit(1)), *_initials(key))
    given = assign(entities.where(~initial), key).unionByName(entities.where(initial).select("value", letters.alias("surrogate")))
    form = F.concat("surrogate", F.when(F.col("feminine") & F.col("value").startswith("family "), "а").otherwise(""))
    by_document = mentions.join(given, "value").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", form.alias("surrogate")))).alias("given"))

    packed = marks(mentions.select(mark_position(F.col("id")).alias("_position")).distinct())
    marked = with_mark(rows, packed, mark_position(F.col("id")), "_near")
    clear = marked.where(~F.col("_near")).select("id", "text", F.lit(0).alias("n_replaced"))
    near = marked.where("_near").join(by_document, "id", "left")
    between = F.split("text", PIECE, -1)

    def looked_up(piece: Column) -> Column:
        return F.when(piece.rlike(ONLY_PART), F.lower(piece)).otherwise(piece)

    def replacement(piece: Column) -> Column:
        new = F.element_at("given", looked_up(piece))
        loud = (F.length(piece) > 1) & (piece == F.upper(piece))
        return F.coalesce(F.when(~piece.rlike(ONLY_PART), new).when(loud, F.upper(new)).otherwise(F.initcap(new)), piece)

    replaced = F.array_join(F.zip_with(between, F.transform(pieces, replacement), lambda part, new: F.concat(
        part, F.coalesce(new, F.lit("")))), "")
    count = F.size(F.filter(pieces, lambda piece: F.map_contains_key("given", looked_up(piece))))
    changed = near.select("id", F.when(F.col("given").isNull(), F.col("text")).otherwise(replaced).alias("text"),
                          F.when(F.col("given").isNull(), 0).otherwise(count).alias("n_replaced"))
    return clear.unionByName(changed).withColumnRenamed("id", id_col)
