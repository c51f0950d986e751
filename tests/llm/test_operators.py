"""The corpus operators against plain versions of what they compute, on small rows with odd ones among them.

All texts, names, addresses and keys here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldlens.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from fieldlens.llm import secrets, sharding, surrogates, token_counts, tokenizing, warc
from fieldlens.llm.common import new_folder
from fieldlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, score double, words string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    parts = ["ra", "to", "mi", "len", "sha", "vor", "ke", "ún", "dal", "po"]
    return " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, nearly copied, repeating, empty, null and very long texts, with clashing column names."""
    texts = [prose(i, 80) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", "", "", None, " \n\t", "one two", "a b c a b c\na b c\na b c"]
    texts += [prose(99, 30_000), "x" * 50_000, "The SAME line\n" * 40, "###&&& $$$ " * 60]
    rows = [(i, t, "s", 0.5, "w") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[2], None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_quality_counts_match_a_plain_count(docs, none):
    trusted = docs.where("doc_id < 30").select("doc_id")
    rows = quality_rules.quality_rules(docs.withColumn("n_words", F.lit("clash")), trusted).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        lines, again = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        triples = list(zip(words, words[1:], words[2:]))
        n = collections.Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.quality_rules(none, none.select("doc_id")).count() == 0


def test_quality_keeps_text_like_the_trusted(spark):
    good = [(i, prose(i, 200)) for i in range(400)]
    junk = [(1000 + i, " ".join(w + "&&&" for w in prose(i + 5000, 200).split())) for i in range(60)]
    table = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    kept = quality_rules.quality_rules(table, table.where("doc_id < 300").select("doc_id")).where("kept")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, _ in good}


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest node that each node reaches."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_brute_force(docs, none):
    rows = docs.collect()
    prints = {plain_fingerprint(r.text) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    group = plain_components(prints, linked)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            g = group[plain_fingerprint(r.text)]
            first[g] = min(first.get(g, r.doc_id), r.doc_id)
    expected = collections.Counter((r.doc_id, plain_fingerprint(r.text), first[group[plain_fingerprint(r.text)]]) for r in rows)
    found = near_duplicates.near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in found) == expected
    assert near_duplicates.near_duplicates(none).count() == 0


def test_crowded_fingerprints_lose_no_link(spark):
    """Hundreds of fingerprints a few bits apart share signatures and are linked by forests."""
    rnd = random.Random(1)
    centres = [rnd.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for c in centres for _ in range(300)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = near_duplicates.near_links(spark.createDataFrame(signed, "fp bigint")).collect()
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    true = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]

    def parts(linked):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for a, b in linked:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in prints}

    assert parts(pairs) == parts(true)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_components_when_links_turn_round_between_readings(spark):
    """Rows of a shuffle may come in another order each time they are read, and links with them."""
    turned = F.udf(lambda i: os.urandom(1)[0] < 128, "boolean").asNondeterministic()
    pairs = spark.range(200).select("id", turned("id").alias("turn"))
    links = pairs.selectExpr("IF(turn, 2 * id, 2 * id + 1) AS a", "IF(turn, 2 * id + 1, 2 * id) AS b")
    rows = connected_components(links).collect()
    assert {r.node: r.component for r in rows} == {i: i - i % 2 for i in range(400)}


def test_shards_are_gapless_and_near_equal(docs, none, spark):
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == collections.Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect()
    )
    assert sharding.shard_by_bytes(none).count() == 0
    # A third of the rows are one text.
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    sizes = [r.b for r in sharding.shard_by_bytes(many).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.05 * max(sizes)


def test_archives_round_trip_in_any_ranges(spark):
    long = "<p>" + prose(5, 100) + "</p>"
    rows = [(4, "http://a.example/x y", long), (2, None, long), (9, "u", long), (3, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long), (7, "u", "é" * 70_000)]
    rows += [(100 + i, "u", prose(i, 300)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    folder = new_folder(spark, "warc")
    assert warc.write_warc(pages, folder).agg(F.sum("records")).first()[0] == len(rows)
    for split in (700, 10_000, 1 << 25):
        found = {r.record_id: r for r in warc.read_warc(spark, folder, split).collect()}
        assert len(found) == len(rows)
        for page_id, _, html in rows:
            payload, r = (html or "").encode(), found[f"urn:page:{'' if page_id is None else page_id}"]
            assert (r.payload_bytes, r.digest) == (len(payload), "sha256:" + hashlib.sha256(payload).hexdigest())
            repeats = page_id in (4, 9)
            assert (r.record_type, r.refers_to) == (("revisit", "urn:page:2") if repeats else ("response", None))
            assert r.payload is None if repeats else bytes(r.payload) == payload


def test_leaks_match_brute_force(docs, none, spark):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    item = " ".join(texts[5].split()[20:50])
    changed = item.split()[:-1] + ["other"]
    items = spark.createDataFrame([(1, item.upper() + "!"), (2, prose(777, 30)), (3, "too short"), (4, None), (None, item)], "item_id bigint, text string")
    more = spark.createDataFrame([(500, prose(8, 50) + " " + " ".join(changed) + " " + prose(9, 10), None, None, None)], DOCS)
    found = decontamination.find_leaks(docs.unionByName(more), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 1), (500, 1)}
    exact = next(r for r in found if r.doc_id == 5)
    assert (exact.start, exact.length, exact.similarity) == (20, 30, 1.0)
    assert next(r for r in found if r.doc_id == 500).similarity == pytest.approx(25 / 27)
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.where("false")).count() == 0


def test_secrets_by_format_and_by_randomness(docs):
    hexes = hashlib.sha1(b"made up").hexdigest()
    text = f"""é Password = "short", api_key: '{hexes}' and AKIA{"Q7" * 9} then {hexes}"""
    found = secrets.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", f"api_key: '{hexes}"), ("hex", hexes), ("access", "AKIA" + "Q7" * 9), ("hex", hexes),
    ]
    rnd = random.Random(4)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rnd.choices(alphabet, k=40)) for _ in range(200)]
    assert sum(secrets.random_strings(f"a {k} b") == [(2, 42)] for k in keys) >= 180
    names = "see my_variable_name_for_2024_report_v2 in /usr/share/python3/site-packages/module and " + prose(1, 500)
    assert secrets.random_strings(names) == []
    masked = {r.text: r.m for r in docs.withColumn("m", secrets.mask_secrets("text")).collect()}
    assert all(t == m for t, m in masked.items())
    assert secrets._masked(text, "[secret]").count("[secret]") == 3


def test_an_edited_item_with_a_distant_fingerprint_is_found(spark):
    # The last tenth of the words is changed: just similar enough, though 16 bits of the fingerprint differ.
    rnd, words = random.Random(13019), [f"w{i}" for i in range(40)]
    item = rnd.choices(words, k=100)
    edited = item[:90] + rnd.choices(words, k=10)
    docs = spark.createDataFrame([(1, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(2, " ".join(item))], "item_id long, text string")
    assert decontamination.find_leaks(docs, items, radius=15).count() == 0
    found = decontamination.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 2)] and found[0].similarity >= 0.8


@pytest.mark.parametrize(("name", "alphabet"), secrets.ALPHABETS)
def test_random_strings_are_found_in_each_alphabet(name, alphabet):
    rnd = random.Random(6)
    for length in (20, 32):
        # Keys made up for the test.
        keys = ["".join(rnd.choices(alphabet, k=length)) for _ in range(300)]
        assert sum(secrets.random_strings(f"a {k} b") == [(2, 2 + length)] for k in keys) >= 280


@pytest.mark.parametrize("length", [200, 50_000])
@pytest.mark.parametrize(("name", "alphabet"), secrets.ALPHABETS)
def test_long_random_strings_are_found(name, alphabet, length):
    key = "".join(random.Random(length).choices(alphabet, k=length))
    found = secrets.find_secrets(f"a {key} b")
    assert found[0][1:] == (2, 2 + length)


def test_long_addresses_are_no_secrets():
    # A web address made up for the test.
    address = "https://shop.example.com/" + "/".join(["garden-tools", "spring-offers-2024", "wooden_handle"] * 8)
    assert len(address) > 280 and secrets.find_secrets(f"see {address} now") == []


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fast, rnd = tokenizing.WordEncoder(path), random.Random(5)
    letters = "abcXYZ  \t\n'´'sStT019²½ªº._-!?$éÉßÿŸ İı\x85\xa0\x1cΣς中<|endoftext|>"
    for i in range(3000):
        text = "".join(rnd.choices(letters, k=rnd.randint(0, 30))) + ("<|endoftext|> x" if i % 50 == 0 else "")
        assert fast.encode(text).tolist() == fast.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizing.WordEncoder(path).tokenizer
    pieces = packing.pack_documents(docs.where("doc_id is not null and doc_id <> 3"), path, length=256, most_open=4).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in docs.where("doc_id is not null and doc_id <> 3").collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[r.doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = total = 0
    for s in by_sequence.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= 256
        total += at
        padding += 0 if at.bit_count() == 1 else 256 - at
    assert padding < 0.03 * total
    assert packing.pack_documents(none, path).count() == 0


def test_counts_follow_edits(docs, none, spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = token_counts.encoding(ranks).encode_ordinary
    rnd = random.Random(3)

    def count(s):
        return len(encode(s))

    for _ in range(300):
        text = "".join(rnd.choices("ab's  \n\t1.,é中 \x85\xa0\x1c don't" * 2, k=rnd.randint(0, 2000)))
        tree = token_counts.CountTree.of(text, count)
        for _ in range(5):
            a = rnd.randint(0, len(text))
            b, new = min(len(text), a + rnd.choice([0, 1, 30])), "".join(rnd.choices("ab c\n", k=rnd.choice([0, 1, 5, 3000])))
            expected = text[:a] + new + text[b:]
            tree, text, _ = tree.edit(text, a, b, new, count)
            assert text == expected and tree.total == count(text)
    change = F.expr("CASE WHEN doc_id % 2 = 0 THEN array(named_struct('start', 3, 'end', 9, 'text', 'new words')) END")
    edited = token_counts.apply_edits(token_counts.count_tokens(docs.withColumn("edits", change), ranks), ranks).collect()
    assert all(r.n_tokens == count(r.text or "") for r in edited)
    long = next(r for r in edited if r.doc_id == 39)
    assert long.n_encoded == 0 and next(r for r in edited if r.doc_id == 0).text[3:12] == "new words"
    assert token_counts.count_tokens(none, ranks).count() == 0


def test_surrogates_are_distinct_and_keep_their_form(docs, spark):
    texts = [
        "Write to Ann.Lee@mail.example.com or +1 (202) 555-0143; ann.lee@mail.example.com again.",
        "Call +1 202 555 0143 or 10.20.30.40, card 4111 1111 1111 1111, on 2024-05-06 at 12.30",
        "Frau Maria Lindner kam. Lindner ging. Г-н Иван Петров здесь.",
        "", None, "nothing here",
    ]
    rows = {r.i: r for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "k").collect()}
    assert [rows[i].n_replaced for i in range(6)] == [3, 3, 5, 0, 0, 0]
    assert all(rows[i].text == texts[i] for i in (3, 4, 5))
    first, second = re.findall(r"\S+@\S+\.com", rows[0].text)
    assert first.lower() == second and first != texts[0].split()[2] and first[0].isupper()
    phones = [re.search(r"\+1[ ()0-9-]+[0-9]", rows[i].text)[0] for i in (0, 1)]
    assert len({re.sub("[^0-9]", "", p) for p in phones}) == 1 and "555-0143" not in phones[0]
    assert "2024-05-06 at 12.30" in rows[1].text and "10.20.30.40" not in rows[1].text
    card = re.search(r"card ([0-9 ]{19})", rows[1].text)[1].replace(" ", "")
    assert surrogates._check_digit(card[:-1]) == card[-1]
    given, family = rows[2].text.split()[1:3]
    assert given in surrogates.GIVEN_NAMES[0] and rows[2].text.count(family) == 2
    numbers = [f"{n:013d}" for n in range(3000)]
    assert len({surrogates.scramble(n, b"k", "card") for n in numbers}) == len(numbers)
    assert surrogates.replace_personal_data(docs, "k").count() == docs.count()


def found_in(text):
    return [(text[a:b], kind) for a, b, kind in surrogates.find_entities(text)]


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        # People made up for the test.
        ("Maria Lindner kam", "Maria Lindner"),
        ("then Mr J. Smith left", "J Smith"),
        ("Señor Juan Carlos García Márquez dijo", "Juan Carlos García Márquez"),
        ("Herr Ludwig van Beethoven ging. Beethoven", "Ludwig Beethoven Beethoven"),
        ("Frau Prof. Dr. Anna Köhler", "Anna Köhler"),
        ("Thomas L. The house", "Thomas L"),
        ("weil Maria das Buch las", ""),
    ],
)
def test_names_are_found_whole(text, parts):
    assert found_in(text) == [(p, "name") for p in parts.split()]
    assert all(surrogates.surrogate("name", p, b"k") != p for p in parts.split() if p not in surrogates._NAME_LIST)


def test_numbers_end_where_their_form_ends():
    # Numbers made up for the test.
    assert found_in("8.8.8.8 12 items, 5 10.0.0.1:80") == [("8.8.8.8", "ip"), ("10.0.0.1", "ip")]
    assert found_in("2025550143 12 items") == [("2025550143", "phone")]
    cards = "4026083977531332 12 items, 4026 0839 7753 1332 12 items, 5 4026-0839-7753-1332"
    assert {(surrogates.identity(k, v), k) for v, k in found_in(cards)} == {("4026083977531332", "card")}
    assert found_in("2025550143@mail.example.com") == [("2025550143@mail.example.com", "email")]


def test_no_original_value_is_left():
    """Mentions inside others, and names from the lists, under many keys; all made up for the test."""
    rnd = random.Random(3)
    names = [*surrogates.GIVEN_NAMES[0][:20], *surrogates.GIVEN_NAMES[3], "Li", "Bo", "Köhler"]
    for i in range(200):
        nested = "".join(f"{rnd.randrange(10**10):010d}." for _ in range(rnd.randint(1, 14))) + "x@mail.example.com"
        name, phone = f"{rnd.choice(names)}", f"+49 {rnd.randrange(10**9):09d}"
        text = f"Frau {name} A. schrieb an {nested} und {phone}, {name}'s 10.0.0.{i}"
        found = surrogates.find_entities(text)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
        assert {name, "A", phone, f"10.0.0.{i}"} < {text[a:b] for a, b, _ in found}
        for a, b, kind in found:
            entity = surrogates.identity(kind, text[a:b])
            new = surrogates.surrogate(kind, entity, str(i).encode())
            assert new != entity and len(surrogates._dressed(text[a:b], kind, new)) > 0


def test_names_keep_apart_under_every_key():
    for members in surrogates.GIVEN_NAMES:
        for i in range(300):
            drawn = [surrogates.surrogate("name", n, b"%d" % i) for n in members]
            assert sorted(drawn) == sorted(members) and all(a != b for a, b in zip(drawn, members))


def test_a_long_directory_is_searched_in_linear_time():
    people = " ".join(f"Maria {a}{b}son" for a in "BCDFGHKLMN" for b in prose(4, 2000).lower().split())
    start = time.process_time()
    assert len(surrogates.find_entities(people)) == 2 * 20_000
    assert time.process_time() - start < 20


def test_every_short_name_has_its_own_surrogate():
    """All made-up names of three letters at once, some of them listed; and letters whose case changes their length."""
    names = [f"{a}{b}{c}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou" for c in "aknz"]
    drawn = [surrogates.surrogate("name", n, b"k") for n in names]
    assert len(set(drawn)) == len(names) and all(a != b for a, b in zip(names, drawn))
    assert all(surrogates.surrogate("name", n, b"k") for n in ("ẞa", "İb", "ßc", "李", "李小龙"))


def test_clashing_surrogates_are_drawn_again(spark):
    """Made-up addresses so short that some draws clash, each in a text of its own and all in one."""
    mails = [f"{a}@{b}.de" for a in "aeiou" for b in "bcdfghjklmnpqr"]
    draws = {str(k): {surrogates.surrogate("email", m, b"%d" % k) for m in mails} for k in range(50)}
    key = next(k for k, first in draws.items() if len(first) < len(mails))
    texts = [*mails, " ".join(mails), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    settled = surrogates.clashes(surrogates.entities_of(table), key).collect()
    assert len(settled) >= len(mails) - len(draws[key]) and all(r.attempt > 0 and r.entity in mails for r in settled)
    rows = {r.i: r.text for r in surrogates.replace_personal_data(table, key).collect()}
    alone = [rows[i] for i in range(len(mails))]
    assert len(set(alone)) == len(mails) and rows[len(mails)] == " ".join(alone)
    assert rows[len(mails) + 1] is None and rows[len(mails) + 2] == ""


def test_learned_quality_on_held_out_text(spark, none):
    good = [(i, prose(i, 120), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i + 700, 120).split()), 0) for i in range(150)]
    table = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    odd = spark.createDataFrame([(5000, None, None), (5001, "", None), (None, "x", 1)], table.schema)
    docs, labels = table.unionByName(odd).withColumnRenamed("quality", "features"), table.where("doc_id % 5 <> 0").select("doc_id", "quality")
    model = quality_classifier.train_quality(docs, labels)
    rows = quality_classifier.score_quality(docs, model).collect()
    assert len(rows) == 303 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 5000]
    assert sum((r.score >= 0.5) == (r.doc_id < 1000) for r in held) >= 0.95 * len(held)
    assert quality_classifier.score_quality(none, model).count() == 0


@pytest.mark.parametrize("known", [[], [1], [0]])
def test_quality_without_both_kinds_of_labels(spark, none, known):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(6)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i in range(4) for q in known], "doc_id bigint, quality int")
    scores = [r.score for r in quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert not known or all((s >= 0.5) == bool(known[0]) for s in scores)
