"""Personal data in texts, replaced by surrogates of the same kind.

Each entity gets a replacement that depends on a secret key and on the entity alone, so all of its
mentions, in any document, change alike. Replacements come from keyed permutations that keep every
character's class: digits stay digits, vowels vowels, letters in their script and case, separators
where they are. A permutation never gives two values the same result; where different rules meet
(numbers with and without a check digit, listed and other names) a check over all entities finds
clashes and draws again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import product
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, small

ROUNDS = 6
MOST_DRAWS = 20
# Names whose letters but the last leave at most this many choices are put in one ring.
MOST_SHORT_NAMES = 2_500
DIGITS = "0123456789"
# Vowels, then consonants, of each script.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "áàâäéèêëíìîïóòôöúùûü", "çñßšžćčłńśźż",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_CLASS = {c: members for members in (DIGITS, *LETTERS) for c in members}

# Common given names by script and gender; one of them is replaced by another of its list.
GIVEN_NAMES = (
    (
        "Alice", "Amanda", "Ana", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Camille", "Carmen", "Catherine", "Charlotte",
        "Christine", "Clara", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Hannah", "Helen", "Isabel", "Jennifer", "Jessica",
        "Julia", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "María", "Marie", "Mary",
        "Monika", "Nathalie", "Nicole", "Nina", "Olivia", "Patricia", "Petra", "Sabine", "Sandra", "Sarah", "Sofia", "Sophie",
        "Stefanie", "Susan", "Susanne", "Ursula",
    ),
    (
        "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Carlos", "Charles", "Christian", "Daniel", "David", "Edward",
        "Felix", "Fernando", "François", "George", "Hans", "Henry", "Jacques", "James", "Javier", "John", "Jorge", "José",
        "Joseph", "Juan", "Jürgen", "Klaus", "Louis", "Luis", "Lukas", "Manuel", "Martin", "Matthew", "Michael", "Miguel",
        "Nicolas", "Patrick", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard", "Robert", "Stefan", "Stephen",
        "Thomas", "Tobias", "William", "Wolfgang",
    ),
    ("Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    ("Александр", "Алексей", "Андрей", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"),
)
_NAME_LIST = {name: names for names in GIVEN_NAMES for name in names}

# Forms of address that announce a name.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra|Sr|Г-н|Г-жа"
# Small words inside names. Those that often stand between a name and a noun ("Maria das Buch") are left out.
PARTICLES = (
    "van(?: de[nr]?)?|von(?: de[mnr])?(?: und zu)?|vom|de(?: la| las| los)?|della|del|di|da|do|dos|du|la|le|el|al|bin|ibn|ter|ten|y"
)
# Words that open a sentence after an initial ("Maria L. The ...").
_OPENERS = "The|This|That|He|She|It|They|We|In|On|At|And|But|Der|Die|Das|Er|Sie|Es|Wir|Und|Il|Elle|Ils|Les|Los|Las|Он|Она|Они|В|И"
# Any letter that isn't a small one: a capital, or one of a script without case.
_CAPITAL = rf"[^\W\d_{''.join(c for c in map(chr, range(0x2000)) if c.islower())}]"
_PART = rf"(?!(?:{_OPENERS})\b){_CAPITAL}[^\W\d_]*(?:['’]{_CAPITAL}[^\W\d_]+)*"
# Parts, initials and particles, as many as there are; the last is a part or an initial.
_NAME = re.compile(rf"(?:{_CAPITAL}\.[ -]?|(?:{PARTICLES})[ -]|d['’]|{_PART}[ -])*{_PART}")
_NAME_PART = re.compile(_PART)
# Letters, with apostrophes between them.
_WORD = re.compile(r"\b[^\W\d_]+(?:['’][^\W\d_]+)*\b")
_APOSTROPHE = re.compile("['’]")
_TITLE = re.compile(rf"\b(?:(?:{TITLES})\b\.? )+")
_BEFORE_MORE = re.compile(rf"\b{_CAPITAL}[^\W\d_]+(?=[ -])")
_LOCAL = re.compile(r"[\w.+%-]+$")
_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
# Digits with at most two separators between them; what such a run holds is told apart below.
_RUN = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){3,}")
_BEGIN, _END = r"(?<![\w.])", r"(?![\w]|\.[0-9])"
_ADDRESS = re.compile(rf"{_BEGIN}(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}{_END}")
# Cards end with their grouping: in one row, 4-4-4-4 (and 3 more), 4-6-5 or 4-6-4.
_CARD = re.compile(
    rf"{_BEGIN}(?:[0-9]{{13,19}}|[0-9]{{4}}([ .-])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{4,5}})){_END}"
)
_CARD_REST = re.compile(rf"[ .-][0-9]{{3}}{_END}")
# Phone numbers whose end is known: without separators, and 3-3-4.
_PHONE = re.compile(
    rf"{_BEGIN}(?:\+[0-9]{{10,12}}|[0-9]{{10,11}}|(?:\+?1[ .-])?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}})(?![.-][0-9]){_END}"
)
_NUMBER = re.compile(rf"{_BEGIN}[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,18}}{_END}")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}")


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest(), "big")


def permute(value: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of all digit lists with ``sizes[i]`` choices at place i.

    Halves take turns: a keyed number drawn from one half is added to the other, which can be undone.
    """
    middle = len(value) // 2
    parts = [(value[:middle], sizes[:middle]), (value[middle:], sizes[middle:])]
    for turn in range(ROUNDS):
        (still, _), (moved, radix) = parts[turn % 2], parts[1 - turn % 2]
        carry = _draw(key, tweak, turn, sizes, still)
        out = []
        for digit, size in zip(reversed(moved), reversed(radix)):
            carry += digit
            out.append(carry % size)
            carry //= size
        parts[1 - turn % 2] = (out[::-1], radix)
    return parts[0][0] + parts[1][0]


def scramble(value: str, key: bytes, tweak: str) -> str:
    """Permute the characters of ``value`` within their classes; others, and case, stay."""
    low = value.lower() if len(value.lower()) == len(value) else value
    at = [i for i, c in enumerate(low) if c in _CLASS]
    classes = [_CLASS[low[i]] for i in at]
    out = list(value)
    moved = permute([c.index(low[i]) for i, c in zip(at, classes)], [len(c) for c in classes], key, tweak)
    for i, c, n in zip(at, classes, moved):
        out[i] = c[n].upper() if value[i] != low[i] else c[n]
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def identity(kind: str, value: str) -> str:
    """What makes two mentions the same entity: separators in numbers and case in addresses don't."""
    if kind in ("phone", "card"):
        return re.sub("[^0-9+]", "", value)
    return value.lower() if kind == "email" else value


def _followers(members: Iterable[str], key: bytes, tweak: str) -> dict[str, str]:
    """Each member's follower in a keyed order of all: none keeps its place, and one pair gives away no other."""
    order = sorted(members, key=lambda m: _draw(key, tweak, m))
    return dict(zip(order, order[1:] + order[:1]))


_listed_names = cache(_followers)


def _choices(letter: str) -> tuple[str, ...]:
    """The letters that may stand for this one, in its case."""
    like = tuple(c.upper() if letter.isupper() else c for c in _CLASS.get(letter.lower(), ""))
    return like if letter in like else (letter,)


@lru_cache(maxsize=100)
def _short_names(letters: tuple[tuple[str, ...], ...], last: str, key: bytes, tweak: str) -> dict[str, str]:
    """The followers of all unlisted names with these choices for each letter, then ``last``."""
    names = ("".join(chosen) + last for chosen in product(*letters))
    return _followers((n for n in names if n not in _NAME_LIST), key, tweak)


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of an ``identity``, another value of its form; each ``attempt`` gives another.

    Only a value without any letter or digit of a known script stays as it is.
    """
    tweak = f"{kind}{attempt or ''}"
    if kind == "name" and entity in _NAME_LIST:
        return _listed_names(_NAME_LIST[entity], key, tweak)[entity]
    if kind == "name":
        # A corpus may hold every short name; in a ring each has a surrogate of its own even then.
        head, last = (entity[:-1], entity[-1]) if len(entity) > 1 else (entity, "")
        letters = tuple(map(_choices, head[:12]))
        if len(head) <= 12 and 1 < prod(map(len, letters)) <= MOST_SHORT_NAMES:
            return _short_names(letters, last, key, tweak)[entity]
    # A short value may be drawn for itself; then it is drawn again.
    draws = (_drawn(kind, entity, key, tweak + "'" * again) for again in range(MOST_DRAWS))
    return next((new for new in draws if new != entity), entity)


def _drawn(kind: str, entity: str, key: bytes, tweak: str) -> str:
    if kind == "name":
        # The last letter stays, as it often tells the gender.
        return scramble(entity[:-1], key, tweak) + entity[-1]
    if kind == "ip":
        return ".".join(map(str, permute([int(x) % 256 for x in entity.split(".")], [256] * 4, key, tweak)))
    if kind == "card" and _check_digit(entity[:-1]) == entity[-1]:
        body = scramble(entity[:-1], key, tweak)
        return body + _check_digit(body)
    if kind == "phone" and entity[0] == "+":
        # The start of the country code stays.
        return entity[:2] + scramble(entity[2:], key, tweak)
    if kind == "email":
        head, dot, top = entity.rpartition(".")
        return scramble(head, key, tweak) + dot + top
    return scramble(entity, key, tweak)


def _numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Addresses, cards and phone numbers; those of a fixed form first, so that no number next to them joins in."""
    for run in _RUN.finditer(text):
        # One character before and two after tell whether a number begins and ends here.
        first = max(0, run.start() - 1)
        rest = text[first : run.end() + 2]
        for kind, pattern in (("ip", _ADDRESS), ("card", _CARD), ("phone", _PHONE), ("", _NUMBER)):
            for m in pattern.finditer(rest):
                (start, end), value = m.span(), m[0]
                digits = re.sub("[^0-9]", "", value)
                if kind == "ip" and any(int(x) > 255 for x in value.split(".")):
                    continue
                if kind == "card" and len(digits) == 16 and len(value) > 16 and _check_digit(digits[:-1]) != digits[-1]:
                    more = _CARD_REST.match(rest, end)
                    longer = digits + more[0][1:] if more else ""
                    if more and _check_digit(longer[:-1]) == longer[-1]:
                        end = more.end()
                found = kind or ("card" if len(digits) >= 13 else "phone")
                if kind or len(digits) >= 13 or value[0] in "+(" or (len(value) > len(digits) and not _DATE.fullmatch(value)):
                    yield first + start, first + end, found
                    # What is taken no longer counts as digits, and keeps its length.
                    rest = rest[:start] + "\n" * (end - start) + rest[end:]


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """Each part of a name, wherever the text has it again; initials only within the name."""
    starts = [m.end() for m in _TITLE.finditer(text)]
    given = {m.start() for m in _BEFORE_MORE.finditer(text) if m[0] in _NAME_LIST}
    people, until = set(), 0
    for start in sorted({*starts, *given}):
        # A name that begins within another is part of it.
        if start < until:
            continue
        name = _NAME.match(text, start)
        parts = list(_NAME_PART.finditer(text, start, name.end())) if name else []
        if len(parts) < 2 and start in given and start not in starts:
            continue
        until = name.end() if name else start
        people |= {p[0] for p in parts if len(p[0]) > 1}
        yield from ((*p.span(), "name") for p in parts if len(p[0]) == 1)
    for word in _WORD.finditer(text) if people else ():
        # A word with apostrophes may hold a name: the longest from each piece on counts.
        cuts = [word.start(), *(m.end() for m in _APOSTROPHE.finditer(text, *word.span())), word.end() + 1]
        i = 0
        while i < len(cuts) - 1:
            ends = (j for j in range(len(cuts) - 1, i, -1) if text[cuts[i] : cuts[j] - 1] in people)
            j = next(ends, None)
            if j:
                yield cuts[i], cuts[j] - 1, "name"
            i = j or i + 1


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """Personal data of one text as (start, end, kind), by start and without overlaps.

    Kinds: email, phone, card (13 to 19 digits in a row, or in blocks), ip, and name (each part of a
    name that follows a form of address, or that begins with a common given name and goes on).
    """
    if not text:
        return []
    found: list[tuple[int, int, str]] = []
    at = text.find("@")
    while at >= 0:
        # A local part has at most 64 characters.
        local, domain = _LOCAL.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((local.start(), domain.end(), "email"))
        at = text.find("@", at + 1)
    found += _numbers(text)
    found += set(_names(text))
    # Of those that begin together the longest counts: an address is more than the number that opens it.
    found.sort(key=lambda f: (f[0], -f[1]))
    apart, until = [], 0
    for entity in found:
        if entity[0] >= until:
            apart.append(entity)
            until = entity[1]
    return apart


def _dressed(value: str, kind: str, replacement: str) -> str:
    """The replacement written like the mention: its separators, a ``+`` prefix, its case."""
    if kind in ("phone", "card"):
        digits = iter(replacement.removeprefix("+"))
        return "".join(next(digits) if c.isdigit() else c for c in value)
    if kind == "email":
        return "".join(r.upper() if c.isupper() else r for c, r in zip(value, replacement, strict=True))
    return replacement


def _entities(texts: pd.Series) -> Iterator[list[dict]]:
    for text in texts:
        yield [{"kind": k, "entity": e} for k, e in {(k, identity(k, text[a:b])) for a, b, k in find_entities(text)}]


def entities_of(docs: DataFrame) -> DataFrame:
    """The entities of every text, as ``text`` (the text's hash), ``kind`` and ``entity``; once for equal texts."""

    @F.pandas_udf("array<struct<kind:string,entity:string>>")
    def entities(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_entities(texts)), dtype=object)

    return docs.select(F.xxhash64("text").alias("text"), F.explode(entities("text")).alias("e")).select("text", "e.*").distinct()


def clashes(found: DataFrame, key: str, most_attempts: int = 20) -> DataFrame:
    """Entities whose first surrogates clash with another entity's, with the ``attempt`` that settles each.

    All entities in ``found`` (``kind``, ``entity``) are compared, in Spark. The smallest entity of a clash keeps
    its surrogate. Raises if ``most_attempts`` draws don't settle all.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, secret, n) for k, v, n in zip(kinds, values, attempts)], dtype=object)

    all_of = found.select("kind", "entity", F.lit(0).alias("attempt")).distinct()
    known = checkpointed(all_of.withColumn("drawn", drawn("kind", "entity", "attempt")))
    for attempt in range(1, most_attempts + 1):
        keeps = known.groupBy("kind", "drawn").agg(F.min("entity").alias("keeps"), F.count(F.lit(1)).alias("n")).where("n > 1")
        again = known.join(keeps, ["kind", "drawn"]).where("entity <> keeps").select("kind", "entity", F.lit(attempt).alias("again"))
        again = checkpointed(again.withColumn("redrawn", drawn("kind", "entity", "again")))
        if again.isEmpty():
            return known.where("attempt > 0").select("kind", "entity", "attempt")
        known = checkpointed(known.join(again, ["kind", "entity"], "left").select(
            "kind", "entity", F.coalesce("again", "attempt").alias("attempt"), F.coalesce("redrawn", "drawn").alias("drawn")
        ))
    raise RuntimeError(f"surrogates still clash after {most_attempts} draws")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of mentions.

    The same ``key`` gives the same surrogates in every run over the same corpus. Texts without
    personal data, empty texts and nulls stay as they are; repeated rows change alike.
    """
    secret, mentioned = key.encode(), checkpointed(entities_of(docs))
    # A text learns only of its own entities that clashed.
    redrawn = mentioned.join(clashes(mentioned, key), ["kind", "entity"]).groupBy("text").agg(
        F.collect_list(F.struct("kind", "entity", "attempt")).alias("_redrawn")
    )
    redrawn = small(checkpointed(redrawn.withColumnRenamed("text", "_text")))

    @F.pandas_udf("struct<text:string,n:int>")
    def replaced(texts: pd.Series, redraws: pd.Series) -> pd.DataFrame:
        rows = []
        for text, redraw in zip(texts, redraws):
            attempts = {} if redraw is None else {(r["kind"], r["entity"]): r["attempt"] for r in redraw}
            out, at, found = [], 0, find_entities(text)
            for start, end, kind in found:
                value = text[start:end]
                entity = identity(kind, value)
                new = surrogate(kind, entity, secret, attempts.get((kind, entity), 0))
                out += [text[at:start], _dressed(value, kind, new)]
                at = end
            rows.append(("".join([*out, text[at:]]) if found else text, len(found)))
        return pd.DataFrame(rows, columns=["text", "n"])

    docs = docs.join(redrawn, F.xxhash64("text") == F.col("_text"), "left").withColumn("_replaced", replaced("text", "_redrawn"))
    return docs.withColumns({"text": F.col("_replaced.text"), "n_replaced": F.col("_replaced.n")}).drop("_replaced", "_redrawn", "_text")
