"""Each operator against a direct computation of what it promises, on small made-up rows with odd ones among them."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidegraph.llm import (context_mixing, decontamination, host_quality, packing, prefix_tokens, quotations, repeated_text,
                           simhash, warc, weak_labels)
from tidegraph.session import scratch_path

SCHEMA = "doc_id long, text string, source string, id long, bucket string"
WORDS = "the of and in stone river window paper light under every garden quiet number seven almost because".split()


def made_up_text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near-copies, blank, null and long ones; ``id`` and ``bucket`` only clash by name."""
    rng = random.Random(4)
    texts = [made_up_text(rng, rng.randint(0, 60)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " more", made_up_text(rng, 4000), "", " \n ", None, "é <|endoftext|> x\n\n  y",
              texts[7] + "\n" + texts[9] + "\n" + texts[7]]
    return [(k, t, None if k % 9 == 0 else f"s{k % 3}", 7, "b") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_are_the_librarys(docs, rows, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    path = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r for r in prefix_tokens.count_tokens(docs, path, limit=40).collect()}
    assert {k: r.n_tokens for k, r in got.items()} == {k: size(t or "") for k, t, *_ in rows}
    for k, text, *_ in rows:
        fits = got[k].fitting_chars
        assert size((text or "")[:fits]) <= 40 and (fits == len(text or "") or size(text[:fits + 1]) > 40)
    assert prefix_tokens.count_tokens(empty, path).count() == 0


def test_unbroken_runs_of_any_length_are_counted():
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(5)
    library, counter = Tokenizer.from_file(path), prefix_tokens.PrefixCounter(path)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    letters, signs = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "".join(rng.choices("!?*#~😂é", k=100_000))
    for text in (letters, signs, "a" * 100_000, "é" * 5000, "we're" * 2000, "e\u0301" * 700, "1a'll" * 900):
        assert sum(counter.counts(text)) == size(text)
        fits = counter.fitting_chars(text, 500)
        assert size(text[:fits]) <= 500 and all(size(text[:fits + k]) > 500 for k in range(1, 40))


def test_quality_measures_and_host_verdict(docs, rows, spark, empty):
    got = {r.doc_id: r for r in host_quality.judge_by_host(docs).collect()}
    for k, text, *_ in rows:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (got[k].n_words, got[k].n_repeat_words) == (len(words), len(covered))
    good = " ".join(f"w{i}" for i in range(30))
    hosts = [(k, "short" if k % 10 else good, "bad") for k in range(100)] + [(k + 100, good, "fine") for k in range(100)]
    kept = host_quality.judge_by_host(spark.createDataFrame(hosts, "doc_id long, text string, source string")).where("kept")
    assert {r.doc_id for r in kept.collect()} == set(range(100, 200))
    assert host_quality.judge_by_host(empty).count() == 0


def fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_linked(docs, rows, empty):
    prints = {k: fingerprint(t) for k, t, *_ in rows}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (f"{p:016x}", group[k]) for k, p in prints.items()}
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_blocks_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_ROWS", 8)
    prints = [(k, (1 << k) - 1) for k in range(40)]
    links = simhash.links_within(spark.createDataFrame(prints, "node long, bits long"), 1)
    whole = simhash.connected_components(links, "a", "b").collect()
    assert len(whole) == 40 and {r.component for r in whole} == {0}


def test_packing_is_gapless_and_tight(docs, rows, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = packing.pack_documents(docs.coalesce(1), tokenizer("byte_bpe_50k.json"), capacity=64, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 64
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_doc[r.doc_id] += r.ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t, *_ in rows}
    for parts in by_sequence.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(by_sequence) <= 1.05 * sum(map(len, by_doc.values())) / 64 + 1
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_scores_and_counts(docs, rows, empty):
    texts = {k: [*(t or "").lower().encode().split(), "end"] for k, t, *_ in rows}
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 7 == 2}
    count = Counter(w for k, t in texts.items() if k not in held for w in t)
    total = sum(count.values())
    got = {r.doc_id: r for r in context_mixing.score_texts(docs).collect()}
    for k, words in texts.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (got[k].held_out, got[k].n_tokens, got[k].train_tokens) == (k in held, len(words), total)
        assert got[k].n_known == sum(w in count for w in words) and got[k].base_score == pytest.approx(base)
        assert got[k].score < 0
    assert sum(got[k].score for k in held) > sum(got[k].base_score for k in held)
    assert context_mixing.score_texts(empty).count() == 0


def test_repeats_go_byte_for_byte(docs, rows, empty):
    first, texts = {}, {k: (t or "").encode() for k, t, *_ in rows}
    for k, t in texts.items():
        for i in range(len(t) - 49):
            first.setdefault(t[i:i + 50], k)
    want = {}
    for k, t in texts.items():
        gone = {j for i in range(len(t) - 49) if first[t[i:i + 50]] < k for j in range(i, i + 50)}
        want[k] = (len(gone), sum(j - 1 not in gone for j in gone), bytes(c for j, c in enumerate(t) if j not in gone))
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want and sum(n for n, *_ in want.values()) > 0
    assert repeated_text.remove_repeats(empty).count() == 0


def test_lines_between_ever_different_neighbours_go(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED_BYTES", 2000)
    rng, line = random.Random(8), "This line stands at the foot of very many pages, whatever they say."
    texts = [made_up_text(rng, 9) + str(k) + line + rng.choice("abc") + str(k) for k in range(300)]
    first = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - 49):
            first.setdefault(t[i:i + 50], k)
    gone = [{j for i in range(len(t) - 49) if first[t[i:i + 50]] < k for j in range(i, i + 50)} for k, t in enumerate(texts)]
    want = {k: (sum(j - 1 not in g for j in g), "".join(c for j, c in enumerate(t) if j not in g)) for k, (t, g) in enumerate(zip(texts, gone))}
    got = repeated_text.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: (r.n_spans, r.kept.decode()) for r in got.collect()} == want


def test_quotations_thread_messages(spark):
    mail = [(1, "First words.\nAnd more.", "a"), (2, "An answer.\n> first  WORDS.\n> And more.", "a"),
            (3, "> An answer.\n> > First words.\nThe last.", "a"), (4, "> First words.\nElsewhere.", "b"), (5, None, "a")]
    got = quotations.conversations_by_quotes(spark.createDataFrame(mail, "message_id long, text string, mailbox string"))
    assert [tuple(r) for r in got.collect()] == [(1, 0, 1, None, "First words.\nAnd more."), (1, 1, 2, 1, "An answer."),
                                                 (1, 2, 3, 2, "The last."), (4, 0, 4, None, "Elsewhere."), (5, 0, 5, None, "")]


def test_long_exchanges_and_side_branches_thread_to_their_first_message(spark):
    # Made-up mail: each message quotes the one before it, but 12 answers message 3.
    mail = [(k, f"Line {k}." + (f"\n> Line {3 if k == 12 else k - 1}." if k else ""), "a") for k in range(13)]
    got = quotations.conversations_by_quotes(spark.createDataFrame(mail, "message_id long, text string, mailbox string"))
    assert {(r.conversation, r.message_id, r.depth) for r in got.collect()} == {(0, k, 4 if k == 12 else k) for k in range(13)}


def test_quotes_lead_to_the_latest_writer_and_signatures_count_less(spark):
    # Made-up mail; 5 answers the second "Yes, thanks.", 6 a message whose signature others carry too.
    sign = "Jo Example\nNorth Street\nRoom 5"
    mail = [(1, "Yes, thanks."), (2, f"Monday at noon.\n{sign}"), (3, f"Something else.\n{sign}"), (4, "Yes, thanks."),
            (5, "> Yes, thanks.\nGood."), (6, "> Monday at noon.\n> " + sign.replace("\n", "\n> ") + "\nFine."),
            (7, "> Fine.\nYes, thanks."), (8, "> Never written.\nNever written.")]
    got = quotations.conversations_by_quotes(
        spark.createDataFrame([(*m, "a") for m in mail], "message_id long, text string, mailbox string"))
    assert {r.message_id: r.reply_to for r in got.collect() if r.reply_to} == {5: 4, 6: 2, 7: 6}


def test_archives_round_trip(spark):
    pages = [(1, "http://a/1", "same"), (2, None, "same"), (3, "http://a/3", "ünique"), (4, "http://a/4", None)]
    folder = scratch_path(spark, "archives")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.html, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, None, 4), 2: ("response", None, "same", 4), 3: ("response", None, "ünique", 7), 4: ("response", None, "", 0)}


def test_classifier_agrees_with_held_out_labels(spark):
    # Made-up abuse and junk, to be told from made-up prose.
    rng, made = random.Random(1), []
    for k in range(1500):
        kind, words = k % 10, [a + b for a, b in zip(rng.choices(WORDS, k=40), rng.choices(WORDS, k=40))]
        if kind == 1:
            words[3], words[20] = "rotter", "blighter"
        made.append((k, " ".join(w + "%%" for w in words) if kind == 2 else " ".join(words), kind))
    docs = spark.createDataFrame(made, "doc_id long, text string, kind int")
    labels = docs.where("doc_id % 2 = 0 or kind = 1").selectExpr("doc_id", "int(kind = 1) toxic").where("doc_id < 1000")
    got = {r.doc_id: r.kept for r in weak_labels.classify(docs, labels).collect()}
    wrong = [k for k, _, kind in made if got[k] == (kind in (1, 2))]
    assert len(wrong) <= 15
    assert weak_labels.classify(docs.limit(0), labels.limit(0)).count() == 0


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    item = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(25))
    edited = item[:40] + "X" + item[41:90] + item[92:]
    docs = [(1, "before " + item.upper().replace(" ", "  ") + " after"), (2, edited), (3, item[:80]), (4, None), (5, "")]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(9, item), (8, None), (7, "abc")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 9, 0), (2, 9, 3)]


def test_edited_items_are_found_wherever_they_lie(spark):
    # Made-up items of many lengths with up to a tenth of edits, at the start, at the end and as whole documents.
    rng, items, docs, want = random.Random(6), [], [], set()
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    for k, size in enumerate([*range(10, 40), *range(60, 240, 6)]):
        items.append((k, letters(size)))
        for place in range(9):
            text = list(items[k][1])
            for _ in range(size // 10):  # mostly bytes left out, in one half of the item or the other
                at = rng.randrange(len(text) // 2) + (place % 2) * (len(text) // 2)
                text[at:at + 1] = rng.choice(["", "", letters(1), letters(1) + text[at]])
            before, after = letters(50) * (place % 3 == 1), letters(50) * (place % 3 == 0)
            want.add((len(docs), k))
            docs.append((len(docs), before + "".join(text) + after))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
