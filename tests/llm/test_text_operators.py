"""Operators on texts against plain Python versions, on small made-up rows that include odd ones."""

import re

import pytest

from quarry.llm import contamination, language, licenses, personal_data, sharding, simhash

SCHEMA = "doc_id long, text string, id string, words int"  # the last two clash with names used inside
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = " ".join(f"w{i}" for i in range(20))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def ascii_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def shared(text, items, span=13):
    words, hit, found = ascii_words(text), set(), set()
    for item, item_text in items:
        passage = ascii_words(item_text)
        width = min(span, len(passage))
        for at in range(len(passage) - width + 1 if width else 0):
            for start in range(len(words) - width + 1):
                if words[start:start + width] == passage[at:at + width]:
                    hit |= set(range(start, start + width))
                    found.add(item)
    return len(words), len(hit), found


def test_contamination_equals_brute_force(spark):
    items = [(1, PASSAGE), (2, "Short ITEM here"), (3, None), (4, "..."), (5, "a a a a a a a a a a a a a a a"), (6, PASSAGE)]
    texts = [None, "", "short item here", f"x {PASSAGE.upper()} y", " ".join(f"w{i}" for i in range(12)), "a " * 40,
             f"É {' '.join(f'w{i}' for i in range(5, 18))} É short item", f"{PASSAGE} filler {PASSAGE} short, item: here!"]
    found = contamination.contamination(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.id: (r.n_words, r.n_hit, set(r["items"])) for r in found.collect()} == {i: shared(t, items) for i, t in enumerate(texts)}


def test_license_phrases_and_notices(spark):
    texts = [None, "", "CC BY cc by", "This is under the GNU General Public License, version 3.", "public license general",
             "Released under the MIT License. All rights reserved", "cc"]
    found = {r.id: [(p.label, p.start) for p in r.places] for r in licenses.license_notices(docs(spark, texts)).collect()}
    assert sorted(found[2]) == [("cc-by", 0), ("cc-by", 2)]
    assert ("gpl", 5) in found[3] and any(label == "gpl-3.0" for label, _ in found[3])
    assert sorted(found[5]) == [("mit", 0), ("reserved", 5)]
    assert found[0] == found[1] == found[4] == found[6] == []


def test_near_duplicates_follow_chains(spark):
    base = " ".join(f"word{i * 7919 % 997}" for i in range(400))
    texts = [base, base + " tail", "quite another text with other words in it", None, "", base, "  \t", base.upper()]
    rows = {r.id: r for r in simhash.near_duplicate_classes(docs(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.bits for i, r in rows.items()} == prints
    label = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            label[i] = min(label[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
    assert {i: r.component for i, r in rows.items()} == label


@pytest.mark.parametrize("bits", [1, 2, 3, 4, 5])
def test_any_few_differing_bits_are_linked(spark, bits):
    rows = []
    for start in range(60):
        mask = sum(1 << ((start + 13 * j) % 64) for j in range(bits))
        value = (start * 0x9E3779B97F4A7C15) & (2**64 - 1)
        rows += [(2 * start, value), (2 * start + 1, value ^ mask)]
    signed = [(n, v - 2**64 if v >> 63 else v) for n, v in rows]
    links = {tuple(sorted(r)) for r in simhash.near_links(spark.createDataFrame(signed, "node long, bits long")).collect()}
    assert {(2 * s, 2 * s + 1) for s in range(60)} <= links if bits <= 4 else not links


def test_fingerprint_keys_are_never_sent_to_all_tasks(spark):
    links = simhash.near_links(spark.range(100).selectExpr("id as node", "xxhash64(id) as bits"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan, plan


def test_personal_data_spans_and_masking(spark):
    texts = [None, "", "mail a.b@mail.example.com now", "ip 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111", "call +1 (368) 555-0098.", "v 2.0"]
    rows = docs(spark, texts)
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans if s.strict] for r in personal_data.personal_data(rows).collect()}
    assert found == {0: [], 1: [], 2: [("email", 5, 25)], 3: [("ip", 3, 11)], 4: [("card", 5, 24)], 5: [("phone", 5, 22)], 6: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[0] is None and masked[2] == "mail [EMAIL] now" and masked[5].startswith("call [PHONE]") and masked[6] == "v 2.0"


def test_overlapping_personal_data_is_masked_to_its_last_end(spark):
    # Made-up numbers and addresses that run into each other.
    texts = ["call +1 368 555 0098 99bob@mail.com now", "+15551234567.john@mail.com", "+1 368 555 0098 1.2.3.4, a@mail.com"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, texts)).collect()}
    assert masked == {0: "call [PHONE] now", 1: "[EMAIL]", 2: "[PHONE], [EMAIL]"}


def test_every_kind_teaches_the_field_wherever_it_stands(spark):
    # Made-up addresses and numbers; the first rows all hold one kind.
    rare = ["ip 10.0.0.1", "card 4111 1111 1111 1111", "call +1 (368) 555-0098", "room 12"]
    texts = docs(spark, [f"mail a{i}@mail.com" for i in range(200)] + ["mail a0@mail.com", None, "no digits"] + rare)
    drawn = personal_data.training_texts(texts, size=50)
    assert set(rare) <= set(drawn) and len(drawn) == len(set(drawn)) == 14


def test_repeated_numbers_are_labelled_alike():
    strict = [f"call +1 ({i}) 555-{i * 7 % 9000 + 1000} today, room {i % 10}" for i in range(200, 500)]
    weights = personal_data.fit_field(strict)
    spans = personal_data.all_spans("call +1 (368) 555-0098 or else (368) 555-0098 again", weights)
    assert [(personal_data.KINDS[k], a, b) for k, a, b, s in spans if not s] == [("phone", 31, 45)]


def test_language_of_held_out_texts(spark):
    known = [("the cat and the dog were there with them", "en"), ("der hund und die katze sind nicht hier", "de"), (None, "de"), ("x", None)]
    profiles = language.language_profiles(spark.createDataFrame(known, "text string, lang string"))
    texts = ["then the other cat was there", "und die hunde sind hier", None, "", "123 !?"]
    found = {r.id: (r.lang_pred, r.score) for r in language.identify_language(docs(spark, texts), profiles).collect()}
    assert [found[i][0] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 < found[i][1] <= 1 for i in (0, 1)) and found[2][1] == 0
    assert {r.lang_pred for r in language.identify_language(docs(spark, texts), {}).collect()} == {"und"}


def test_languages_that_differ_in_letters_beyond_a_to_z(spark):
    # Made-up words whose only difference is one letter.
    profiles = language.language_profiles(spark.createDataFrame([("баба баб", "one"), ("іаіа іаі", "two")], "text string, lang string"))
    found = {r.id: r.lang_pred for r in language.identify_language(docs(spark, ["баба", "іаіа", "баб", "іаі"]), profiles).collect()}
    assert found == {0: "one", 1: "two", 2: "one", 3: "two"}


def test_capacity_is_the_smallest_possible():
    def least(sizes, shards):
        if shards == 1 or len(sizes) <= 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), least(sizes[i:], shards - 1)) for i in range(1, len(sizes) + 1))

    for sizes in ([5], [1, 1, 1], [3, 9, 2, 2, 7, 1], [10, 1, 1, 1, 1, 1], [2, 2, 2, 2, 2, 2, 2, 8]):
        for shards in (1, 2, 3, 4):
            cuts = sharding.smallest_capacity_cuts(sizes, shards)
            assert len(cuts) <= shards
            assert max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])) == least(sizes, shards)


def test_shards_keep_equal_texts_and_have_no_gaps(spark):
    texts = [f"text {i % 70}" * (i % 9) for i in range(300)] + [None, None]
    rows = sharding.shard_documents(docs(spark, texts), 7).collect()
    places, slots = {}, {}
    for r in rows:
        places.setdefault(texts[r.id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(slots) < 7


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (contamination.contamination(none, items), licenses.license_notices(none), simhash.near_duplicate_classes(none),
                   personal_data.personal_data(none), sharding.shard_documents(none, 4), language.identify_language(none, {})):
        assert result.collect() == []
