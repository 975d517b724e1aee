"""Text operators on small made-up rows, odd ones included, against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import one_of_each_group
from trailhead.llm.bytebpe import SPLIT_PATTERN, decode_documents, encode_documents, rank_encoding
from trailhead.llm.compression import fit_classifier
from trailhead.llm.linededup import SHINGLE, document_lines, drop_repeated_lines
from trailhead.llm.ngramjoin import longest_prefix, similar_documents
from trailhead.llm.packing import pack_documents, window_ends
from trailhead.llm.preference import format_preferences
from trailhead.llm.tokenstore import join_planes, read_token_store, split_planes, write_token_store
from trailhead.llm.urltemplates import judge_urls
from trailhead.llm.wordbpe import tokenizer_path, word_tokenizer
from trailhead.session import fresh_dir

SCHEMA = "doc_id long, text string, n_tokens int"
WORD_FILE, RANK_FILE = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"

# Made-up texts: null, empty, white space only, repeated, very long, without spaces, other scripts.
TEXTS = [None, "", " \n\t ", "The cat sat.", "The cat sat.", "don't stop, it's 9.5% 'S", "İstanbul ΣΑΣ ß é\u0301 ªº",
         "x<|endoftext|>y", "日本語のテキスト。", "a" * 5000, "One more sentence here. " * 4000, "tab\tand  two   spaces \n\n end "]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 7) for i, text in enumerate(TEXTS)] + [(None, "no id", 7), (3, TEXTS[3], 7)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def word_ids(text, end_id):
    tokenizer = word_tokenizer(tokenizer_path(WORD_FILE)).tokenizer
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_planes_round_trip(planes):
    for n in (0, 1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
        assert np.array_equal(join_planes(split_planes(ids, planes), n), ids)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_store_returns_all_ids_in_order(spark, documents, planes):
    path = fresh_dir(spark, "test-store")
    write_token_store(documents, path, tokenizer_path(WORD_FILE), end_id=1, planes=planes)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    position = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert row.start == position
        assert np.frombuffer(row.ids, "<u4").tolist() == word_ids(text, 1)
        position += row.n_tokens


def test_byte_bpe_round_trip(documents):
    ranks = tokenizer_path(RANK_FILE)
    encoding = rank_encoding(ranks)
    assert encoding._pat_str == SPLIT_PATTERN
    for row in decode_documents(encode_documents(documents, ranks), ranks).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert bytes(row.content) == text.encode()
        assert row.ids == " ".join(map(str, encoding.encode_ordinary(text)))


@pytest.mark.parametrize("limit", [64, 256])
def test_packing_places_every_id_once(documents, limit):
    pieces = pack_documents(documents, tokenizer_path(WORD_FILE), end_id=2, limit=limit).collect()
    sequences, by_document = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        by_document[p.doc_id].append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
    for doc_id in set(range(len(TEXTS))) - {3}:
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(by_document[doc_id])), "<u4").tolist()
        assert ids == word_ids(TEXTS[doc_id], 2)


def test_windows_cost_least():
    random = np.random.default_rng(3)
    limit = 16

    def padding(n):
        return 0 if n & (n - 1) == 0 else limit - n

    for _ in range(100):
        total = int(random.integers(1, 60))
        at = np.union1d(random.integers(1, total + 1, 20), [*range(8, total, 8), total])
        cost = random.integers(0, 6, len(at))
        ends, cuts, best = [0, *at.tolist()], [0, *cost.tolist()], [0]
        for e in range(1, len(ends)):
            best.append(cuts[e] + min(best[s] + padding(ends[e] - ends[s]) for s in range(e) if ends[e] - ends[s] <= limit))
        windows = window_ends(at, cost, limit, last=True)
        assert best[-1] == sum(padding(b - a) for a, b in zip([0, *windows], windows)) + sum(
            cuts[ends.index(w)] for w in windows)


def test_similar_documents_match_brute_force(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(random.choice(words, 80)) for _ in range(12)]
    near = [" ".join(w if random.random() > 0.02 else "changed" for w in t.split()) for t in texts for _ in range(4)]
    rows = list(enumerate([*texts, *near, texts[0].upper(), None, "", "two words", "two  words"]))
    found = {r.doc_id: (r.class_id, r.n_links) for r in
             similar_documents(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, class_id int")).collect()}
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label, links = {i: i for i in sets}, Counter()
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    for a in sets:
        links[a] = sum(a != b and bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in sets)
    assert found == {i: (label[i], links[i]) for i in sets}
    assert longest_prefix(0.8) == 8 and longest_prefix(0.5) == 3


@pytest.mark.parametrize("limit", [0.8, 0.5])
def test_forest_finds_nearly_all_links(spark, limit):
    random = np.random.default_rng(8)
    # Made-up texts: copies of a few with more or fewer words changed, so that their similarities spread.
    texts = []
    for t in range(12):
        words = [f"t{t}w{i}" for i in range(200)]
        texts += [" ".join(w if random.random() > share else f"x{random.integers(10**6)}" for w in words)
                  for share in random.uniform(0, 0.05, 12)]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), limit).collect()
    sets = [{tuple(w[k:k + 5]) for k in range(196)} for w in map(str.split, texts)]
    links = Counter(i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and len(a & b) >= limit * len(a | b))
    assert sum(links.values()) > 100 and all(r.n_links <= links[r.doc_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.9 * sum(links.values())


def test_texts_without_own_id_go_one_by_one(spark):
    copied, unique, other, twice = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "unique", "other", "twice"))
    rows = [(1, copied), (None, copied), (None, unique), (7, copied), (7, other), (None, twice), (None, f"{twice} more"), (8, "")]
    kept = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {(r.doc_id, r.text) for r in kept if "twice" not in r.text} == {(1, copied), (None, unique), (7, other), (8, "")}
    assert len(kept) == 5


def test_repeated_lines_stay_once(spark):
    line = ("a line of several words which, with small changes here or there, can be found again in many of the "
            "documents that people share among them")
    near = line.replace("among them", "among us")
    rows = [(5, f"{line}\nsomething of its own number five"), (2, f"first of all\n{line.upper()} "), (7, near), (8, None),
            (9, ""), (10, "yes\nyes"), (11, f"{line}\n{line}\nlast words of the document eleven")]
    kept = drop_repeated_lines(spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, n_lines int"))
    assert kept.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_dropped) for r in kept.collect()} == {
        5: ("something of its own number five", 1), 2: (rows[1][1], 0), 7: ("", 1), 8: (None, 0), 9: ("", 0),
        10: ("yes\nyes", 0), 11: ("last words of the document eleven", 2)}


def test_repeated_lines_without_spaces(spark):
    # Made-up text: characters in arbitrary order, without meaning.
    line = "".join(chr(0x4E00 + 37 * i) for i in range(39))
    other = line[:13] + "".join(chr(0x7E00 + i) for i in range(7)) + line[20:]
    rows = [(1, line), (2, other), (3, "\u4e01" + line)]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: line, 2: other, 3: ""}


def test_near_copies_go_from_crowded_buckets(spark):
    random = np.random.default_rng(3)
    # Made-up lines: a passage that all share, and words of their own.
    passage = " ".join(f"passage{i}" for i in range(24))
    lines = [f"{passage} " + " ".join(f"own{n}x{i}" for i in random.permutation(12)) for n in range(150)]
    rows = [*enumerate(lines), *((1000 + i, f"{line} again") for i, line in enumerate(lines))]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect() if r.text} == set(range(150))


def test_short_lines_are_judged_on_request(spark):
    rows = spark.createDataFrame([(1, "short line\n\nno"), (2, "short line\n\nno")], "doc_id long, text string")
    assert [r.n_dropped for r in drop_repeated_lines(rows).collect()] == [0, 0]
    kept = drop_repeated_lines(rows, min_chars=5)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "short line\n\nno", 2: "\nno"}


def test_classifier_tells_held_out_junk(spark):
    random = np.random.default_rng(1)
    words = ["river", "mountain", "walk", "early", "light", "stone", "quiet", "path", "under", "the", "and", "of"]

    def text(good):
        chosen = random.choice(words, 60)
        return " ".join(chosen) if good else "!! ".join(w.upper() for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    learnt = spark.createDataFrame([*rows[:400], rows[0]], "doc_id long, text string, good int")
    model = fit_classifier(learnt.drop("good"), learnt.select("doc_id", "good"))
    test = spark.createDataFrame([*rows[400:], (1000, None, None), (1001, "", None)], "doc_id long, text string, good int")
    scores = {r.doc_id: (r.score, r.good) for r in test.withColumn("score", model.score(test["text"])).collect()}
    assert np.mean([(s >= 0.5) == (g == 1) for s, g in scores.values() if g is not None]) > 0.95
    assert scores[1000][0] == scores[1001][0] and 0 <= scores[1000][0] <= 1
    empty = fit_classifier(learnt, learnt.select("doc_id", "good").limit(0))
    assert {r[0] for r in test.select(empty.score(test["text"])).collect()} == {0.5}


def test_urls_follow_rules_then_templates(spark):
    urls = [(i, f"https://Shop.Example.com/spam/{i}?x=1") for i in range(60)]
    urls += [(100 + i, f"https://shop.example.com/news/{i}") for i in range(60)]
    urls += [(200, None), (201, "no host"), (202, "http://sub.site.net/es/1"), (203, "http://site.net/es"), (204, "x://A#b")]
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in urls if i < 200], "url_id long, good int")
    found = {r.url_id: r for r in judge_urls(spark.createDataFrame(urls, "url_id long, url string"), labels,
                                             {"net/es/": "block", "site.net/es/": "allow"}).collect()}
    assert len(found) == len(urls)
    assert (found[0].host, found[0].path, found[0].verdict) == ("shop.example.com", "/spam/0", "block")
    assert {found[i].verdict for i in range(60)} == {"block"} and {found[i].verdict for i in range(100, 160)} == {"allow"}
    assert (found[200].host, found[200].path, found[201].host, found[204].host) == ("", "", "", "a")
    assert (found[202].rule, found[202].verdict, found[203].rule) == ("site.net/es/", "allow", None)


def test_url_templates_reach_the_last_segment(spark):
    urls = [(i, f"https://example.com/a/b/c/d/{'spam' if i < 60 else 'news'}/{i}") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i, _ in urls], "url_id long, good int")
    found = judge_urls(spark.createDataFrame(urls, "url_id long, url string"), labels, {}).collect()
    assert {(r.url_id < 60, r.verdict) for r in found} == {(True, "block"), (False, "allow")}


def test_one_very_deep_url_is_settled_at_once(spark):
    urls = [(i, f"https://example.com/{'spam' if i < 60 else 'news'}/{i}") for i in range(120)]
    urls += [(200, "https://example.com/spam" + "/deep" * 2000), (201, "https://other.org" + "/a" * 1000)]
    labels = spark.createDataFrame([(i, int(i >= 60)) for i, _ in urls if i < 200], "url_id long, good int")
    found = {r.url_id: r for r in judge_urls(spark.createDataFrame(urls, "url_id long, url string"), labels, {}).collect()}
    assert len(found) == len(urls)
    assert {(i < 60, r.verdict) for i, r in found.items() if i < 120} == {(True, "block"), (False, "allow")}
    assert found[200].template == "/spam" + "/*" * 2000
    assert found[201].template == "/*" * 1000


def test_preferences_share_their_prompt(spark):
    schema = "pair_id long, turn long, role string, text string, part int"
    # Made-up conversations.
    chosen = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "hello", 0), (2, 0, "user", "a", 0), (3, 0, None, None, 0)]
    rejected = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "no", 0), (2, 0, "user", "a", 0), (2, 1, "assistant", "b", 0),
                (3, 0, None, None, 0), (None, 0, "user", "x", 0)]
    rows = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema),
                              "[{role}]", "/").collect()
    assert sorted((r.pair_id, r.part, r.content, r.masked_chars) for r in rows) == [
        (1, "chosen", "[assistant]hello/", 11), (1, "prompt", "[user]hi/", 9), (1, "rejected", "[assistant]no/", 11),
        (2, "prompt", "[user]a/", 8), (2, "rejected", "[assistant]b/", 11), (3, "prompt", "[]/", 3)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(none).count() == similar_documents(none).count() == 0
    assert pack_documents(none, tokenizer_path(WORD_FILE), end_id=2).count() == 0
    path = fresh_dir(spark, "empty-store")
    write_token_store(none, path, tokenizer_path(WORD_FILE), end_id=1)
    assert read_token_store(spark, path).count() == 0


def test_lines_are_lower_cased_once(spark):
    documents = spark.range(1).selectExpr("id AS doc_id", "concat('  A Line of ΟΔΟΣ \\nSHORT\\n', id) AS text")
    lines = document_lines(documents, 5)
    assert [(r.pos, r.line) for r in lines.collect()] == [(0, "a line of οδος"), (1, "short")]
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1


def test_lines_of_crowded_buckets_match_brute_force(spark):
    random = np.random.default_rng(9)
    # Made-up lines: variants of a few templates with more or fewer words changed, so that many pairs lie around the limit.
    lines = []
    for t in range(3):
        template = [f"word{t}x{i}" for i in range(30)]
        lines += [" ".join(w if random.random() > share else f"own{random.integers(10**6)}" for w in template)
                  for share in random.uniform(0, 0.25, 80)]
    rows = list(enumerate(lines))
    kept = drop_repeated_lines(spark.createDataFrame([(i, x, 1, 2) for i, x in rows], "doc_id long, text string, _gone int, N_Lines int"))
    assert kept.columns == ["doc_id", "text", "_gone", "n_lines", "n_dropped"]
    sets = [set(re.findall(SHINGLE, line)) for line in lines]
    label = list(range(len(lines)))
    similar = [(a, b) for a in label for b in label[:a] if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in lines:
        for a, b in similar:
            label[a] = label[b] = min(label[a], label[b])
    assert {r.doc_id for r in kept.collect() if r.text} == set(label)
