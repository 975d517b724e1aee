"""Token alignment on odd texts against a plain walk over all token ends."""

from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from trailhead.llm.alignment import encode_with_both, link_support, token_groups, tokenizer_pair
from trailhead.llm.bytebpe import encode_text, rank_encoding
from trailhead.llm.wordbpe import token_bytes, tokenizer_path

# Made-up texts: null, empty, white space, look-alikes of special tokens, a sign that one model uses for spaces.
TEXTS = [None, "", " ", "The cat sat on the mat.", "The cat sat on the mat.", "x<|endoftext|>y <s> </s>", "a▁b", "naïve  café\n\n\t1234",
         "日本語のテキスト。", "é \x00 ﻿", "zzzz " * 3000, "Unbelievable counterintuitive tokenizers! " * 50, "<0x41>"]


def expected(texts):
    a_model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        groups, links, tokens = [], [], ([], [])
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            a, b = [(i, token_bytes(a_model.id_to_token(i))) for i in a], [(i, b_bytes(i)) for i in b_model.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
                tokens = a, b
        a, b = map(list, tokens)
        while a:
            group, sizes = ([], []), [0, 0]
            while not sizes[0] or sizes[0] != sizes[1]:
                side = int(sizes[0] > sizes[1])
                token, content = (a, b)[side].pop(0)
                group[side].append(token)
                sizes[side] += len(content)
            groups.append("|".join(",".join(map(str, ids)) for ids in group))
            links.append((group[0][-1], group[1][-1]))
        rows.append((len(tokens[0]), len(tokens[1]), links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), groups)
            for n_a, n_b, links, groups in rows]


def test_groups_and_support_match_a_plain_walk(spark):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = [(None if i == 4 else i, text, 1) for i, text in enumerate(TEXTS)]
    encoded = encode_with_both(spark.createDataFrame(rows, "doc_id long, text string, a int").repartition(3), *files)
    found = token_groups(encoded, *files).join(link_support(encoded, *files), "row").collect()
    assert len(found) == len(TEXTS)
    by_id = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    assert by_id == {doc_id: row for (doc_id, _, _), row in zip(rows, expected(TEXTS))}
    assert by_id[6] == (0, 0, 0, 0, 0, 0, "") and any("," in r[-1] for r in by_id.values())


def test_no_documents(spark):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    encoded = encode_with_both(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_groups(encoded, *files).count() == link_support(encoded, *files).count() == 0


def test_very_long_white_space():
    encoding = rank_encoding(tokenizer_path("byte_bpe_50k.tiktoken"))
    spaces = " " * 100_000
    for text in (f"a b{spaces}c", f"{spaces}\n", f"{spaces}\x1c!", f"x\x1c{'y ' * 40_000}"):
        assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    million = encode_text(encoding, " " * 1_000_000 + "word")
    assert encoding.decode(million.tolist()) == " " * 1_000_000 + "word"


def test_first_tokenizer_gives_the_ids_of_its_file():
    pair = tokenizer_pair(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    model.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert encode_text(pair.a, text).tolist() == model.encode(text, add_special_tokens=False).ids
