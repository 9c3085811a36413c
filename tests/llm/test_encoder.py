"""The word encoder gives exactly the ids of the tokenizers library, and personal data may sit in hostile texts."""

import random

from tokenizers import Tokenizer

from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.token_ids import WordEncoder, encoder, tokenizer_file

# Letters whose lower case is longer, combining marks, several scripts, punctuation, white space and tokenizer marks.
PARTS = ["TATİ", "İ", "i̇", "é", "é", "word", "Words", "ΟΔΟΣ", "日本", "हिन्दी", "ß", "12", "½", "²", ",", ".", "!?", "'s", "'", "-", " ", "  ",
         "\n", "\t", "<|", "|>", "</w>", "_", " ", "​"]


def test_ids_equal_the_library():
    draw = random.Random(11)
    texts = ["TATİ, and", "", " ", *("".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(6_000))]
    ids, bounds = encoder(tokenizer_file()).encode(texts, None)
    library = Tokenizer.from_file(tokenizer_file())
    for text, a, b, want in zip(texts, bounds, bounds[1:], library.encode_batch(texts, add_special_tokens=False)):
        assert ids[a:b].tolist() == want.ids, text


def test_words_of_letters_go_straight_to_the_merges():
    tool, asked = WordEncoder(tokenizer_file()), []
    whole = tool.tokenizer

    class Recorder:
        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    tool.tokenizer = Recorder()
    text = "Plain words, Straße, ÉLAN! ΟΔΟΣ. 日本 it's हिन्दी"
    ids, _ = tool.encode([text], None)
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert set(asked) == {",", "!", ".", "it's", "हिन्दी"}


def test_very_long_runs_keep_their_text(spark):
    """Made up: an address with 200,000 domain labels, and as many digits and dots."""
    texts = ["x@" + "a." * 200_000 + "com", "7" * 200_000, "." * 200_000, "1." * 200_000, "write to jane.roe@example.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pseudonymize(docs, "secret").collect()}
    assert len(found) == 5 and found[2] == texts[2] and "jane.roe" not in found[4]
