"""Token alignment against a plain version that walks over the tokens' bytes."""

import collections
import os

import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.alignment import aligned_tokens, byte_values

# Made up for the test: other scripts, split characters, white space of all kinds, tokenizer marks, repeats.
TEXTS = ["Quiet rivers, quiet stones.", "Quiet rivers, quiet stones.", None, "", " ", "  two  spaces\n\nand\ttabs ",
         "日本の𝄞é ΟΔΟΣ TATİ, naïve", "a ▁ b", "<s> <|endoftext|> <0x41>", "x" * 5_000, "word " * 30_000, "　a ​ b\x00"]


def aligned(texts):
    folder, values = os.environ["TOKENIZER_DIR"], byte_values()
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def tokens(text):
        left = [(i, bytes(values[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text)]
        return left, right

    found, counts, highest = [], collections.Counter(), collections.Counter()
    for text in texts:
        groups = []
        left, right = tokens(text) if text else ([], [])
        if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + (text or "")).encode():
            groups, at, i, j = [([], [])], [0, 0], 0, 0
            while i < len(left) or j < len(right):
                side = int(at[0] > at[1])
                token, raw = (left, right)[side][(i, j)[side]]
                i, j, at[side] = i + 1 - side, j + side, at[side] + len(raw)
                groups[-1][side].append(token)
                if at[0] == at[1]:
                    groups.append(([], []))
            groups.pop()
        links = [(x, y) for l, r in groups for x in l for y in r]
        counts.update(set(links))
        found.append((groups, links))
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(sum(len(l) for l, _ in groups), sum(len(r) for _, r in groups), len(groups), len(links),
             sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             ";".join(f"{','.join(map(str, l))}|{','.join(map(str, r))}" for l, r in groups)) for groups, links in found]


def test_alignment_matches_a_walk_over_the_bytes(spark):
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, block int, pair string").repartition(3)
    got = {r["doc_id"] or 0: tuple(r)[1:] for r in aligned_tokens(docs, block_chars=200).collect()}
    want = dict(enumerate(aligned(TEXTS)))
    assert want[7] == (0, 0, 0, 0, 0, 0, "") and want[6][0] > 0
    assert got == want
    assert aligned_tokens(docs.limit(0)).count() == 0


def test_words_before_a_closing_space_keep_their_tokens(spark):
    texts = ["end. ", "\n ", "next", "  ", "> ", "　 ", "last"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: tuple(r)[1:] for r in aligned_tokens(docs).collect()}
    assert got == dict(enumerate(aligned(texts)))
