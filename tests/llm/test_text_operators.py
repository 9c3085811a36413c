"""Text operators against plain Python versions, on small rows with odd cases."""

import collections
import gzip
import hashlib
import itertools
import math
import random
import re
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import token_codec, web_archives
from starmart.llm.contamination import benchmark_hits
from starmart.llm.divergence import quality
from starmart.llm.language_model import held_out, score_texts
from starmart.llm.licenses import PHRASES, TEMPLATES, license_notices
from starmart.llm.near_duplicates import near_duplicates, superminhash
from starmart.llm.packing import _best_fit, pack, pack_documents
from starmart.llm.pseudonyms import pseudonymize
from starmart.llm.separators import count_tokens, document_lengths, write_token_files
from starmart.llm.storage import Workspace
from starmart.llm.token_ids import encoder, tokenizer_file

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}
WORDS = "the of and to in was lamp river stone paper quiet green walks under every morning".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Made up for the tests: repeated rows, ties, nulls, blanks, one very long text, other scripts.
TEXTS = [sentence(1, 80), sentence(1, 80), sentence(1, 79) + " changed", sentence(2, 300), None, "", " \t\n", "One",
         "ΟΔΟΣ. déjà-vu… ÉTÉ, l'eau", sentence(3, 30_000), "a b\n" * 40, sentence(4, 120) + " " + sentence(5, 14)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 7, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, n_words int, key string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] if len(columns) != 1 else r[1] for r in frame.select("doc_id", *columns).collect()}


def words(text, pattern="[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


ALNUM = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_signatures_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [values[:2000], values[500:2500], values[:3], values[:0]]
    signature = superminhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.15
    assert len(set(signature[2])) == 128 and (signature[3] == signature[3][0]).all()


def test_benchmark_search_matches_every_window(spark, docs, empty):
    items = [(1, sentence(5, 14)), (2, "ONE"), (3, None), (None, sentence(2, 20)), (4, sentence(5, 14)), (5, "b a b")]
    benchmark = spark.createDataFrame([(*x, 0) for x in items], "item_id long, text string, doc_id int")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text, ALNUM)
        for k in range(max(min(1, len(w)), len(w) - 9)):
            windows[tuple(w[k:k + 10])] |= {str(item)} - {"None"}
    want = {}
    for i, t in enumerate(TEXTS):
        w, hit, found = words(t, ALNUM), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert by_id(benchmark_hits(docs, benchmark), *columns) == want
    assert not any(by_id(benchmark_hits(docs, benchmark.limit(0)), "n_hit").values())
    assert benchmark_hits(empty, benchmark).count() == 0


def test_quality_measures(docs, empty):
    want = {}
    for i, t in enumerate(TEXTS):
        w = re.findall("[^\x20\x09-\x0D]+", t or "")
        times, repeated = collections.Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if times[w[k], w[k + 1], w[k + 2]] > 1:
                repeated |= {k, k + 1, k + 2}
        lines = [x for x in (t or "").split("\n") if words(x)]
        want[i] = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated),
                   len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert by_id(quality(docs), "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert quality(empty).count() == 0


def test_symbols_between_words_are_no_text(spark):
    rows = [(i, sentence(i, 200), "en") for i in range(20)] + [(99, sentence(99, 200).replace(" ", " ### "), "en")]
    found = by_id(quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")), "kept")
    assert not found.pop(99) and all(found.values())


def test_rare_languages_make_no_reference(spark):
    rows = [(i, sentence(i, 200), "en") for i in range(20)]
    # Made up for the test: symbols inside the words, under languages that few documents have.
    rows += [(100 + i, sentence(100 + i, 200).replace(" ", "#$% "), lang) for i, lang in enumerate(["xx", None, ""])]
    rows += [(200, sentence(200, 200), "yy"), (201, sentence(201, 200), None)]
    found = by_id(quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")), "kept", "base_failed")
    assert not any(failed for _, failed in found.values())
    assert {i for i, (kept, _) in found.items() if not kept} == {100, 101, 102}


def test_packing_places_every_token_once(docs, empty):
    ids, bounds = encoder(tokenizer_file()).encode(TEXTS, 0)
    rows = pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    for doc, part in rows.sort_values("piece").groupby("doc_id"):
        own = ids[bounds[doc]:bounds[doc + 1]]
        assert part["length"].sum() == len(own)
        assert [own[a:a + n].tolist() for a, n in zip(part["start"], part["length"])] == [list(x) for x in part["ids"]]
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 2048
    assert rows["sequence_id"].nunique() == math.ceil(len(ids) / 2048)
    assert pack_documents(empty).count() == 0


def test_local_search_reaches_the_fewest_bins():
    lengths = np.array([26, 31, 35, 48, 38, 7, 57, 39, 45, 28, 24, 42, 32, 24])
    bins = pack(lengths, 100)
    assert len(_best_fit(lengths, 100)[1]) == 6
    assert bins.max() + 1 == 5 and np.bincount(bins, lengths).max() <= 100


def test_token_files_round_trip(docs, empty):
    ids, bounds = encoder(tokenizer_file()).encode(TEXTS, 1)
    want = {i: (int(a), int(b - a), zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))}
    assert by_id(token_codec.round_trip(docs), "start", "n_tokens", "ids_crc32") == want
    assert token_codec.round_trip(empty).count() == 0
    files = token_codec.write_token_files(docs, Workspace(docs.sparkSession, "test-token-files"))
    assert by_id(token_codec.read_token_files(files), "ids") == {
        i: ids[a:b].tolist() for i, (a, b) in enumerate(zip(bounds, bounds[1:]))}


def test_token_segments_notice_damage():
    ids = np.random.default_rng(2).zipf(1.3, 9000).clip(max=60_000).astype(np.uint32)
    segment = token_codec.encode([5, None], np.array([8000, 1000]), ids)
    names, lengths, back = token_codec.decode(segment)
    assert names == [5, None] and lengths.tolist() == [8000, 1000] and (back == ids).all()
    with pytest.raises(ValueError):
        token_codec.decode(segment[:-400] + bytes(400))


def test_license_phrases_and_notices(spark):
    rows = [(1, "x\nReleased under the MIT License.\nMit  license", 0), (2, None, 0), (3, "license", 0), (4, "", 0),
            (5, "redistribution and use in source and binary forms, with or without modification are permitted", 0),
            (6, "the GNU General Public License and the Apache-License", 0)]
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    found = by_id(license_notices(spark.createDataFrame(rows, "doc_id long, text string, license int")), *columns)
    assert found == {
        1: (8, 2, 4, 6, "mit", "mit"), 2: (0, 0, None, None, "", ""), 3: (1, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""), 5: (14, 0, None, None, "", "bsd"), 6: (9, 2, 2, 7, "apache,gpl", "apache,gpl")}


def test_wrapped_license_notices(spark):
    notices = [
        ("bsd", "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided"),
        ("mpl", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"),
        ("mit", "Permission is hereby granted, free of charge,\nto any person obtaining\na copy of this software and"),
        ("", "Redistribution and use in\n" + "source " * 20 + "\nand binary forms, with or without modification, are permitted")]
    rows = [(i, f"{sentence(i, 60)}\n{text}\n{sentence(i, 60)}") for i, (_, text) in enumerate(notices)]
    found = by_id(license_notices(spark.createDataFrame(rows, "doc_id long, text string")), "labels")
    assert found == {i: label for i, (label, _) in enumerate(notices)}


def test_license_labels_match_every_block(spark):
    # Made-up mixtures: notices whole, wrapped, shortened or with words between, and phrases close to them.
    rng, texts = random.Random(5), ["released under the GPL license", "Released under the license of the city council",
                                    "Released\nunder the MIT", "GNU Lesser General\nPublic License"]
    for _ in range(150):
        parts = []
        for _, _, notice in rng.sample(TEMPLATES, 2):
            found = [w for w in notice.split() if rng.random() > rng.choice((0, 0.1, 0.3))]
            parts += [w + rng.choice((" ", " ", " ", " x ", "\n")) for w in found] + [sentence(rng.random(), rng.randrange(9)), "\n"]
        texts.append("".join(parts))

    def labels(text):
        v, found = words(text, ALNUM), set()
        found |= {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {' '.join(v)} "}
        for label, name, notice in TEMPLATES:
            wanted = words(notice, ALNUM)
            span = math.ceil(1.25 * len(wanted))
            blocks = [words(line, ALNUM) for line in text.split("\n")] + [v[i:i + span] for i in range(len(v))]
            if any(set(name.split()) <= set(b) and 10 * len(set(wanted) & set(b)) >= 8 * len(set(wanted)) for b in blocks):
                found.add(label)
        return ",".join(sorted(found))

    found = by_id(license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "labels")
    assert found == {i: labels(text) for i, text in enumerate(texts)}
    assert [found[i] for i in range(4)] == ["", "", "mit", "gpl"]


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    # All personal data here is made up for the test.
    rows = [(1, "card 4111 1111 1111 1111, again 4111111111111111.", "a"), (2, "+1 (212) 555-0123 or 10.0.0.7", "b"),
            (3, "on 2024-02-29, not 2024-02-30", "c"), (4, None, None), (5, "version 2.0 of 12345", "e"),
            (6, "write to jo@example.com", "f"), (7, "call +1 (212) 555-0123", "g")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string")
    out = pseudonymize(frame, "made-up secret")
    assert out.columns == frame.columns and "made-up" not in out._jdf.queryExecution().toString()
    text = by_id(out, "text")
    assert text[4] is None and text[5] == rows[4][1] and "jo@example.com" not in text[6]
    spaced, plain = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})\.", text[1]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(plain)) % 10 == 0
    phone = re.match(r"\+1 \(\d{3}\) \d{3}-\d{4}", text[2])[0]
    assert phone != "+1 (212) 555-0123" and text[7] == f"call {phone}"
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, not 2024-02-30", text[3]) and "2024-02-29" not in text[3]


def test_pseudonyms_of_phones_and_cards_in_other_formats(spark):
    # All numbers here are made up for the test.
    hidden = ["+12125550123", "2125550123", "+33 1 99 00 12 34", "01 99 00 12 34", "+49 30 23125 123", "3782 822463 10005",
              "+44 (20) 7946 0018", "378282246310005"]
    kept = ["1700000000000", "4111111111111112", "4111 1111 1111 1112", "1700000000", "3.2125550123"]
    rows = [(i, f"see {x} 2024.") for i, x in enumerate(hidden + kept)]
    new = by_id(pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "made-up secret"), "text")
    for i, x in enumerate(hidden):
        shape = re.sub("[0-9]", "[0-9]", re.sub("([+().])", r"\\\1", x))
        assert new[i] != rows[i][1] and re.fullmatch(rf"see {shape} 2024\.", new[i]), (x, new[i])
    assert [new[i + len(hidden)] for i in range(len(kept))] == [t for _, t in rows[len(hidden):]]
    assert new[0][4:6] == "+1" and new[0][6:16] == new[1][4:14]
    assert new[2].startswith("see +33 ") and new[2][8:20] == new[3][5:17] and new[4].startswith("see +49 ")


def test_separators_across_blocks(spark, docs, empty):
    ids, bounds = encoder(tokenizer_file()).encode(TEXTS, None)
    assert by_id(count_tokens(docs), "n_tokens") == dict(enumerate(np.diff(bounds).tolist()))
    files = write_token_files(docs, Workspace(spark, "test-separators"))
    small = {tuple(r) for r in document_lengths(files, block_tokens=7 * 100).collect()}
    assert small == {tuple(r) for r in document_lengths(files).collect()}
    assert count_tokens(empty).count() == 0


def test_language_model(docs, empty):
    seen = collections.Counter(w for i, t in enumerate(TEXTS) if not held_out(i) for w in [*words(t), None])
    n, v, want = sum(seen.values()), len(seen), {}
    for i, t in enumerate(TEXTS):
        w = [*words(t), None]
        want[i] = (len(w), sum(x in seen for x in w), n, pytest.approx(sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in w)))
    scored = score_texts(docs).cache()
    assert by_id(scored, "n_tokens", "n_known", "train_tokens", "base_score") == want
    assert all(s < 0 for s in by_id(scored, "score").values())
    assert score_texts(empty).count() == 0


def test_language_model_scores_do_not_depend_on_partitions(docs):
    one, many = (by_id(score_texts(docs.repartition(n, "doc_id")), "score") for n in (1, 7))
    assert one == {i: pytest.approx(s) for i, s in many.items()}


def test_language_model_of_blank_texts(spark):
    rows = [(i, t) for i, t in enumerate([None, "", " \n"] * 4)]
    scored = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string")), "n_tokens", "score")
    assert len(scored) == 12 and all(n == 1 and s < 0 for n, s in scored.values())


PAGES = [(3, "http://a/", "<p>é" + "x" * 100), (1, "http://b/ä\n", "<p>é" + "x" * 100), (2, None, None), (4, "u", "short"),
         (5, "u", "short"), (None, "u", "<p>é" + "x" * 100), (1, "http://b/", "<p>é" + "x" * 100)]


def test_web_archives_round_trip(spark):
    frame = spark.createDataFrame([(*p, "d") for p in PAGES], "page_id long, url string, html string, digest string")
    want = sorted((i or 0, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                   "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, _, h in PAGES)
    found = sorted(((r[0] or 0, *r[1:]) for r in web_archives.round_trip(frame).collect()), key=lambda r: r[:2])
    assert found == want
    assert web_archives.round_trip(frame.limit(0)).count() == 0


@pytest.mark.parametrize("suffix", [".warc", ".warc.gz"])
def test_packages_of_other_tools(spark, tmp_path, suffix):
    # Made-up records: several archives, UUID ids, other types and digests, and an index that leaves some out.
    def record(kind, number, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number:032x}>", *more,
                f"content-length: {len(block)}"]
        data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
        return gzip.compress(data) if suffix.endswith("gz") else data

    http = ("Content-Type: application/http;msgtype=response", "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    large = b"long\r\n\r\n" * 30_000
    first = [record("warcinfo", 1, b"software: made up\r\n"), record("request", 2, b"GET / HTTP/1.1\r\n\r\n", http[0]),
             record("response", 3, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + large, *http)]
    second = [record("revisit", 4, b"", http[1], f"WARC-Refers-To: <urn:uuid:{3:032x}>"), record("resource", 5, b"")]
    places = [sum(map(len, first[:k])) for k in (2, 1)]
    index = "".join(f'com,example)/ 20240101000000 {{"offset": "{at}", "filename": "a{suffix}"}}\n' for at in places)
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as z:
        z.writestr("datapackage.json", "{}")
        z.writestr(f"archive/a{suffix}", b"".join(first))
        z.writestr(f"archive/b{suffix}", b"".join(second))
        z.writestr("indexes/index.cdx.gz", gzip.compress(b"!meta 0 {}\n" + index.encode()))
    found = web_archives.read_archives(spark.createDataFrame([(str(tmp_path / "a.wacz"),)], "file string")).collect()
    assert {(int(r["record_id"][-2:], 16), r["record_type"], r["payload"] and bytes(r["payload"])) for r in found} == {
        (1, "warcinfo", b"software: made up\r\n"), (2, "request", b""), (3, "response", large), (4, "revisit", None),
        (5, "resource", b"")}
    revisit, = (r for r in found if r["record_type"] == "revisit")
    assert revisit["refers_to"].endswith("03") and revisit["payload_digest"].startswith("sha1:")
    with open(tmp_path / "a.wacz", "rb") as file:
        assert sorted(web_archives._record_offsets(file, web_archives.stored_members(
            file, (tmp_path / "a.wacz").stat().st_size))[f"a{suffix}"]) == sorted(places)


def test_archives_keep_all_payloads_of_one_page(spark):
    a, b, c = ("<p>" + x * 100 for x in "abc")
    frame = spark.createDataFrame([(1, "u", a), (2, "u", b), (3, "u", a), (3, "u", b), (3, "u", c)],
                                  "page_id long, url string, html string")
    found = web_archives.round_trip(frame).select("page_id", "payload_digest", "record_type", "refers_to").collect()
    digest = {x: hashlib.sha256(x.encode()).hexdigest() for x in (a, b, c)}
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, digest[a], "response", None), (2, digest[b], "response", None), (3, digest[a], "revisit", 1),
        (3, digest[b], "revisit", 2), (3, digest[c], "response", None)], key=str)


def test_zip_directories_with_64_bit_fields(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("packed", "p" * 99, zipfile.ZIP_DEFLATED)
        with z.open("wide", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        z.comment = b"PK note"
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        member, = web_archives.stored_members(file, file.size())
        file.seek(member.start)
        assert (member.name, file.read(member.size)) == ("wide", b"stored bytes")
