"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagewise.llm import chat, main_text, mixing, near_duplicates, packing, repetition, token_files, topk, warc
from pagewise.llm.tables import shared_folder
from pagewise.llm.tokens import encoder, tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string, N_WORDS int"


@pytest.fixture(scope="module")
def documents():
    """Random words, copies with changes, repeated lines, odd white space, a null, an empty and a very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß,.") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for i in range(120):
        if i % 3 == 2:  # a near copy
            words = re.findall(r"\S+|\n", texts[rng.randrange(len(texts))])
            for _ in range(rng.choice((0, 1, 2, 6))):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 8))]
            texts.append("\n".join(lines + lines[:1] * (i % 5 == 0)))
    texts += [None, "", " \n\t ", "One", "one", "a  b   c　 d<|endoftext|>", "long word " * 30_000]
    return [(i, t, f"s{i % 4}" if i % 11 else None, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def frame(spark, documents):
    return spark.createDataFrame(documents, DOCS)


def test_repetition_counts(frame, documents):
    found = {r.doc_id: r for r in repetition.judge(frame).collect()}
    for doc, text, *_ in documents:
        words = re.findall(WORD, text or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts, covered, lines, seen = Counter(grams), set(), 0, set()
        for i, g in enumerate(grams):
            if counts[g] > 1:
                covered.update(range(i, i + 5))
        for line in (text or "").split("\n"):
            if re.search(WORD, line):
                lines += line in seen
                seen.add(line)
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), lines, len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_long_repeated_windows_have_lower_limits(spark):
    def text(words, times, letters):
        """200 words, of which ``words`` in a row, ``letters`` long, come several times."""
        again = " ".join(f"{i:0{letters}d}" for i in range(words))
        rest = [f"w{i:04d}" for i in range(200 - words * times)]
        return " ".join(x for i in range(times) for x in (again, *rest[i::times]))

    # at most 38 of 200 words lie in repeats: too few for the rule on words, and for that on windows of five
    rows = [(1, text(19, 2, 5)), (2, text(6, 6, 5)), (3, text(9, 4, 7)), (4, text(6, 6, 7))]
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (False, False), 2: (False, True), 3: (False, False), 4: (False, True)}


def test_near_duplicates_equal_all_pairs(frame, documents):
    sets = {}
    for doc, text, *_ in documents:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(WORD, text or "")]
        sets[doc] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(parent[a], parent[b])
            changed |= parent[a] != parent[b]
            parent[a] = parent[b] = least
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert found == {d: (len(s), parent[d]) for d, s in sets.items()}
    assert len(links) > 10


def test_copies_with_many_changes_each_are_not_all_compared(spark, monkeypatch):
    rng, copies = random.Random(3), 300
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(copies):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            words[at] = f"x{i}x{at}"
        texts.append(" ".join(words))
    compared, similar_pairs = [], near_duplicates.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar_pairs(pairs, *others)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [{tuple(w[i : i + 5]) for i in range(146)} for w in map(str.split, texts)]
    component = {r.doc_id: r.component_id for r in rows}
    similar = {(a, b) for a in range(copies) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and all(component[a] == component[b] for a, b in similar)
    linked = {x for pair in similar for x in pair}
    assert all(component[i] == i for i in range(copies) if i not in linked) and len(linked) < copies - 50
    # beyond the first comparison, in which each meets a few others
    assert sum(compared[1:]) < 10 * copies


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_sketches_of_any_length_never_differ_more_than_their_sets(spark):
    base = [f"w{i}" for i in range(900)]
    texts = [" ".join(base[a:b]) for a, b in ((0, 900), (0, 700), (100, 900), (0, 60), (0, 70), (5, 64), (0, 6), (0, 0))]
    rows = near_duplicates.set_facts(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id").collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    sketches = [np.frombuffer(r.sketch, np.uint64) for r in rows]
    assert len({len(x) for x in sketches}) > 2
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert near_duplicates.sketch_distance(sketches[a], sketches[b]) <= len(sets[a] ^ sets[b])
    # sets that differ in a fifth of their elements show most of it
    assert near_duplicates.sketch_distance(sketches[0], sketches[1]) > 150


def changed_copies(rng, base, copies, most):
    """``base`` with up to ``most`` characters changed at even distances, as often as asked for."""
    for _ in range(copies):
        line, n = list(base), rng.randrange(most + 1)
        for k in range(n):
            line[(2 * k + 1) * len(line) // (2 * n)] = rng.choice(("z", "", "éé"))
        yield "".join(line)


def tokens(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, frame, documents):
    manifest = token_files.write_token_files(frame, shared_folder(spark, "test"), tokenizer_file())
    start, expected = 0, []
    for doc, text, *_ in documents:
        ids = tokens(text, 2)
        expected.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(manifest).collect())) == expected
    first = manifest.orderBy("shard").first()
    (doc, ids), *_ = token_files.read_records(first.path, [1])
    assert (doc, len(ids), crc(ids)) == (expected[1][0], *expected[1][2:])


def test_workers_keep_known_ids_in_two_bytes_each():
    kept = encoder(tokenizer_file())
    text = " ".join(f"w{i}é" for i in range(30_000))
    (ids,) = kept.encode(pa.array([text]))
    assert ids.dtype == np.uint32 and ids.tolist() == tokens(text, 0)[:-1]
    assert kept.ids.itemsize == 2


def test_packing_places_every_token_once(frame, documents):
    rows = packing.pack(frame, tokenizer_file()).collect()
    texts = {doc: tokens(text, 0) for doc, text, *_ in documents}
    ends, places = dict.fromkeys(texts, 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and crc(texts[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
        ends[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {d: len(x) for d, x in texts.items()}
    assert sorted(places) == list(range(len(places)))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_mixing_meets_targets(frame, documents):
    rows = mixing.mix_sources(frame).collect()
    assert sorted(r.doc_id for r in rows) == [d for d, *_ in documents]
    total = sum(r["size"] for r in rows)
    targets, taken = {}, Counter()
    source = {d: s for d, _, s, _ in documents}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"]) and r.target <= 2 * r.source_size
        targets[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] += r.taken
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    largest = {s: max(r["size"] for r in rows if source[r.doc_id] == s) for s in targets}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)


def test_mix_keeps_rows_without_key(spark):
    rows = [(None, "one two three", "a", 3), (1, "four five six", "a", 3), (None, "seven eight nine", "b", 3), (2, "ten eleven twelve", "b", 3)]
    table = spark.createDataFrame(rows, DOCS)
    taken = sum(r.taken for r in mixing.mix_sources(table).collect())
    found = mixing.repeat_documents(table).collect()
    assert any(r.doc_id is None for r in found)
    assert sum(len(r.text.split()) for r in found) == taken


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-3, 3)) / 4 for _ in range(4)]) for i in range(300)] + [(300, None), (301, [1.0, None, 0.0, 0.0]), (400, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", topk.integer_vector(F.col("v")).alias("vector"))
    vectors = {i: [int(1024 * x) for x in v] for i, v in rows[:300]}
    expected = []
    for q in (0, 100, 200):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:10]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(table.filter("id % 100 = 0"), table).collect())) == expected


def test_archives_reject_records_inside_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # looks like a record
    rows = [(i, f"http://x/{i} a\nb" if i % 9 else None, None if i % 7 == 0 else "é" * (i % 50) + inner * (i % 4)) for i in range(200)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), shared_folder(spark, "test"))
    first, expected = {}, []
    for i, _, html in rows:
        data = (html or "").encode()
        original = first.setdefault(data, i)
        expected.append((i, len(data), warc.digest(data), "response" if original == i else "revisit", None if original == i else original))
    for size in (500, 1 << 24):
        found = warc.read_archives(archives, size).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        assert sorted(map(tuple, found.collect())) == expected


def test_conversations_read_back(spark):
    nasty = ["</turn>", "<turn:user>x", "<\\/turn>", "a\\", "<", "<turn/>", "", None, "</turn>\n"]  # made up: control strings of the template
    rows = [(c, t, random.Random(c * 99 + t).choice(("user", "assistant", "a>b%3E", None)), nasty[(c + t) % len(nasty)]) for c in range(9) for t in range(c + 1)]
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for c in range(9):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        r = found[c]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_minimum_cut_is_cheapest():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1.5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}
        cost = lambda keep: sum(-g if k else 0 for g, k in zip(gains, keep, strict=True)) + sum(w for (a, b), w in edges.items() if keep[a] != keep[b])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert cost([int(k) for k in main_text.minimum_cut(gains, edges)]) == pytest.approx(best)


def test_main_text_of_a_page():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies on this site.</p></div>
    <article><header><h1>Title</h1></header><p>First &amp; <b>bold<p>second  line.<div class="ad">Buy this now.</div><script>"</p>"</script></article>
    <div id="comments"><p>Great article, thank you for sharing it!</p></div><footer>&copy; Site</footer></body></html>"""
    assert main_text.main_text(page) == "Title First & bold second line."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_article_in_a_layout_wrapper():
    post = "<p>The first paragraph says what happened.</p><p>The second one tells why it did, at some length.</p>"
    rest = '<div id="comments"><article class="comment"><p>Thank you for sharing this, I have waited for it for years and years, and so have all my friends.</p></article></div>'
    others = '<div class="related"><article><p>Another story.</p></article></div><div class="sidebar"><p>Most read today.</p></div>'
    expected = "The first paragraph says what happened. The second one tells why it did, at some length."
    for page in (
        f'<div class="content-sidebar-wrap"><main>{post}{rest}{others}</main></div>',
        f'<div class="content-sidebar-wrap"><article>{post}</article>{rest}{others}</div>',
        f'<main><div class="has-sidebar"><div id="share-page"><article>{post}</article></div>{rest}</div>{others}</main>',
        f"<article>{post}</article>{rest}{others}",
    ):
        assert main_text.main_text(page) == expected
