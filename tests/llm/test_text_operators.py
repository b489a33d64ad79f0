"""Text operators against plain Python versions, on small invented rows that include nulls, empty and repeated texts."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from cardledger.llm import queries, suffix_levels
from cardledger.llm.byte_bpe import SPLIT_PATTERN, PieceEncoder, decode_ids, encode_texts, read_ranks
from cardledger.llm.language_id import identify_language, language_profiles
from cardledger.llm.line_dedup import drop_shared_lines
from cardledger.llm.mixing import mix_documents
from cardledger.llm.near_dedup import near_duplicate_classes
from cardledger.llm.personal_data import find_all, find_identifiers, find_personal_data
from cardledger.llm.suffix_levels import GRAM, gram_hashes, remove_repeated_strings
from cardledger.session import ship_package

SCHEMA = "doc_id long, text string, ids string, spans int, copy_key string"


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    ship_package(spark)


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    source = random.Random(seed)
    return ["".join(source.choice("abcdefgh") for _ in range(source.randint(2, 8))) for _ in range(n)]


def test_shared_lines_stay_only_in_the_first_document(spark):
    texts = ["A shared line here\nown one\nA shared line here", None, "", " a SHARED line here\t\nshort", "short", "own\n\n"]
    found = {r.doc_id: r for r in drop_shared_lines(table(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[0].n_dropped == 0
    assert found[3].text == "short" and (found[3].n_lines, found[3].n_dropped) == (2, 1)
    assert [found[i].text for i in (1, 2, 4, 5)] == ["", "", "short", "own\n\n"]
    assert {r.doc_id for r in drop_shared_lines(table(spark, texts), min_documents=3).collect() if r.n_dropped} == set()
    assert drop_shared_lines(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_repeated_strings_equal_a_scan_of_all_strings(spark, batches):
    base, other = " ".join(words(1, 80)), " ".join(words(2, 60))
    texts = [base, None, other + base[100:350], "é" * 130, "", base[:260] + other, "a" * 400, base, "x" + other[:99], other]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone.update(range(at, at + 100))
            seen.add(string)
        expected[i] = (len(data), len(gone), bytes(b for at, b in enumerate(data) if at not in gone))
    found = remove_repeated_strings(table(spark, texts), batches).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


def test_near_duplicates_share_a_class(spark):
    long = words(3, 300)
    edited = [*long[:150], "changed", *long[151:]]
    unlike = [w if i % 7 else "other" for i, w in enumerate(long)]
    texts = [" ".join(long), " ".join(edited).upper(), " ".join(unlike), None, "", "!!", "!!", "??", "two words", "Two words", " ".join(long)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 0}
    assert near_duplicate_classes(table(spark, texts).limit(0)).count() == 0


def test_token_ids_equal_those_of_the_common_tokenizer(spark):
    ranks = read_ranks(spark, queries.vocabulary_path())
    texts = ["It's 12,345 o'clock\n\n  now", None, "", " " * 40 + "x", "naïve 日本語 🙂", "ab" * 3_000, "\t\n \r\n", "<|endoftext|>"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as lines:
        same = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    expected = tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=same, special_tokens={})
    encoded = encode_texts(table(spark, texts), ranks)
    both = [*decode_ids(encoded, ranks).collect(), *encode_texts(table(spark, texts), ranks, decoded=True).collect()]
    assert len(both) == 2 * len(texts) and encode_texts(table(spark, texts).limit(0), ranks).count() == 0
    for r in both:
        assert r.ids == expected.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_long_pieces_are_encoded_in_time(spark):
    ranks = read_ranks(spark, queries.vocabulary_path())
    source = random.Random(9)
    pieces = ["".join(source.choice("etaoinshrdlu") for _ in range(1_000_000)), "".join(map(chr, range(0x4E00, 0x6000))), "a" * 300]
    expected = tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    start = time.monotonic()
    found = PieceEncoder(ranks).encode([p.encode() for p in pieces])
    assert time.monotonic() - start < 30
    assert [ids.tolist() for ids in found] == [expected.encode_ordinary(p) for p in pieces]


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = queries.document_languages(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").where("held_out")
    known = found.join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert known.where("lang = lang_pred").count() >= 0.98 * known.count() > 0


def test_texts_without_letters_have_no_language(spark):
    profiles = language_profiles(spark.createDataFrame([("the cat and the dog", "en"), ("x", None), (None, "fr")], "text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in identify_language(table(spark, ["the dog", None, "", "12 !?", "e"]), profiles).collect()}
    assert found == {0: "en", 1: "und", 2: "und", 3: "und", 4: "en"}
    assert {r.lang_pred for r in identify_language(table(spark, ["the dog"]), {}).collect()} == {"und"}


def test_plain_identifiers_equal_simple_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    source = random.Random(5)
    for _ in range(5_000):
        text = "".join(source.choice("a1.@-+ 2()5é") for _ in range(40))
        found = find_identifiers(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        sound = [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == sound


@pytest.mark.parametrize(
    ("text", "kind", "source"),
    [  # invented contact details
        ("İ write to bob (at) example [dot] com now", "email", "bob (at) example [dot] com"),
        ("ask bob at example dot co dot uk", "email", "bob at example dot co dot uk"),
        ("mail аnn@exаmple.com", "email", "аnn@exаmple.com"),
        ("ring plus four nine one two three four five six seven!", "phone", "plus four nine one two three four five six seven"),
        ("card ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
        ("card ４１１１ 1111 1111 1111 one each", "card", "４１１１ 1111 1111 1111"),
        ("host 192[.]168[.]1[.]1 is up", "ip", "192[.]168[.]1[.]1"),
        ("host 10 dot 0 dot 0 dot 1 is up", "ip", "10 dot 0 dot 0 dot 1"),
        ("host at 10.0.0 dot one is up", "ip", "10.0.0 dot one"),
        ("host one nine two dot one six eight dot one dot 15.", "ip", "one nine two dot one six eight dot one dot 15"),
        ("host one.one.one.one is up", "ip", "one.one.one.one"),
        ("card 4111 1111 1111 one one one one", "card", "4111 1111 1111 one one one one"),
        ("card four 111 1111 1111 111 one.", "card", "four 111 1111 1111 111 one"),
        ("card " + "four" + ".one" * 15, "card", "four" + ".one" * 15),
        ("ring +49 30 12 three four five now", "phone", "+49 30 12 three four five"),
        ("ring plus four nine 30 123456 now", "phone", "plus four nine 30 123456"),
        ("to jane dot doe at example dot com", "email", "jane dot doe at example dot com"),
        ("me at j(dot)m[.]doe(@)example.com", "email", "j(dot)m[.]doe(@)example.com"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, source):
    assert [(k, text[a:b], plain) for k, a, b, plain in find_all(text)] == [(kind, source, False)]


@pytest.mark.parametrize("at", ["{at}", "<at>", "(@)", " [ at ] ", " at ", "[at]", " (at) ", "{ @ }"])
def test_every_form_of_at_is_undone_whatever_else_the_text_says(at):
    text = f"jane{at}example.com"  # invented address
    assert find_all(f"ask {text} now") == [("email", 4, 4 + len(text), False)]


def test_a_longer_disguised_address_is_listed_beside_the_plain_part():
    assert find_all("jane[.]doe@example.com") == [("email", 0, 22, False), ("email", 7, 22, True)]  # invented address


def test_at_in_prose_is_no_address():
    text = "sold at 3.50, seen at 10.30am; reach me at jane.doe@example.com"  # invented address
    assert [(k, text[a:b], plain) for k, a, b, plain in find_all(text)] == [("email", "jane.doe@example.com", True)]


@pytest.mark.parametrize(
    "text",
    [
        "She looked at him.He smiled",
        "Look at www.example.com",
        "We met at St.Pancras",
        "more at example.com and at example.org",
        "They stayed at home.it rained",
        "He arrived at Paris.Com is a suffix",
        "see it at news.example.co.uk today",
    ],
)
def test_prose_with_at_before_a_dot_is_no_address(text):
    assert find_all(text) == []


def test_cards_and_phones_equal_simple_patterns():
    source = random.Random(6)  # random digits, made up for the test
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    seen = Counter()
    for _ in range(20_000):
        text = "".join(source.choice("00123456789 -+.(x") for _ in range(45))
        found = find_identifiers(text)
        for kind, pattern, least, most in (("card", card, 16, 19), ("phone", phone, 8, 15)):
            expected = []
            for m in pattern.finditer(text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                check = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
                if least <= len(digits) <= most and (kind == "phone" or check % 10 == 0):
                    expected.append((kind, *m.span()))
            assert [x for x in found if x[0] == kind] == expected
            seen[kind] += len(expected)
    assert min(seen["card"], seen["phone"]) > 50


def test_personal_data_of_odd_texts(spark):
    found = {r.doc_id: r.spans for r in find_personal_data(table(spark, [None, "", "a@b.cc 1.2.3.4 1.2.3.999"])).collect()}
    assert found[0] == found[1] == [] and [(s.kind, s.start, s.end) for s in found[2]] == [("email", 0, 6), ("ip", 7, 14)]


def test_mix_meets_target_shares(spark):
    texts = [" ".join(words(i % 7, 20)) + (" good fine well" if i % 3 else " bad awful poor") for i in range(90)] + [None, ""]
    labelled = spark.createDataFrame([(i, "up" if i % 3 else "down") for i in range(0, 90, 2)], "doc_id long, domain string")
    mixed = mix_documents(table(spark, texts), labelled, {"up": 0.5, "down": 0.5}).collect()
    total = sum(r.tokens for r in mixed)
    for domain in ("up", "down"):
        assert abs(sum(r.tokens * r.rate * r.posteriors[domain] for r in mixed) / total - 0.5) < 0.02
    assert len(mixed) == 92 and all(r.rate >= 0 for r in mixed)
    unlabelled = mix_documents(table(spark, texts), labelled.limit(0), {"up": 1.0}).collect()
    assert {r.copies for r in unlabelled} == {1}


def test_reports_carry_digests_of_what_stays(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = queries.token_id_report(spark, folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in tokens} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    lines = queries.shared_line_report(spark, folder).where("n_dropped = 0").collect()
    assert all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in lines)


def test_passages_around_one_phrase_are_told_apart(spark):
    source = np.random.default_rng(8)
    phrases = source.integers(97, 123, (2_000, GRAM), dtype=np.uint8)
    phrase = phrases[np.argmin(gram_hashes(phrases.reshape(-1))[::GRAM])]  # passages are compared where this hash is least
    rows = []
    for i in range(200):  # 200,000 different passages, each with the phrase in its middle
        passages = source.integers(97, 123, (1_000, 120), dtype=np.uint8)
        passages[:, 44 : 44 + GRAM] = phrase
        rows.append((i, passages.tobytes().decode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert {r.n_removed for r in remove_repeated_strings(docs).collect()} == {0}


def test_suffix_levels_merge_unless_told_otherwise(spark, monkeypatch):
    written = []
    materialize = suffix_levels.materialize
    monkeypatch.setattr(suffix_levels, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    passage = "".join(f"line {i} of a passage made up for the test\n" for i in range(5))
    texts = [f"{n} {passage}{n}" for n in range(12)]
    found = remove_repeated_strings(table(spark, texts)).collect()
    assert "suffix-level" in written
    assert sorted(r.n_removed > 0 for r in found) == [False] + [True] * 11
