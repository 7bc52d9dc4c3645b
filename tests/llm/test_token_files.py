"""Word-by-word encoding against the tokenizer itself, and the files' encoding; texts are made up."""

import glob
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedworks.llm import token_files
from feedworks.llm.text_arrays import text_chunks

PIECES = ["don't", "'tis", "we'll", "'s", "x'Ll9", "''re", "\"'s", "a1b22", "7", "007's", "(word)", "a.b,c", "--", "…",
          "Ünï", "éa", "á'd", "1́", "≠", "≮b", "̸", "ﬁ", "İ", "ß9ß", "日本語", "3½",
          "٣٤", "😀a", "a😀'm", "_", "A_B", "UPPER", "upper", " ", " ", "\x00", "a\x7fb", "‍", "K", "'", "'''t"]
SPACES = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "", ""]


@pytest.fixture(scope="module")
def definition():
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def encoded(tokenizer, texts):
    found = []
    for chunk in text_chunks(pa.array(texts, pa.string()), 500):
        ids, bounds = tokenizer.encode(chunk)
        ids = ids.to_pylist()
        found += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
    return found


def test_ids_equal_those_of_the_tokenizer(definition, monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) + rng.choice(SPACES) for _ in range(rng.randrange(12)))
             for _ in range(6000)]
    texts += ["", None, " ", "<|endoftext|>", "a<|endoftext|>b 12", "<|endoftext", "word " * 3000]
    plain = Tokenizer.from_str(definition)
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID] for t in texts]
    assert encoded(token_files.WordTokenizer(definition), texts) == expected
    monkeypatch.setattr(token_files, "CACHED_WORDS", 150)
    assert encoded(token_files.WordTokenizer(definition), texts) == expected


def test_places_keep_their_numbers_when_the_table_grows():
    rng = np.random.default_rng(2)
    hashes = np.unique(rng.integers(0, 1 << 63, 3000, dtype=np.uint64) << np.uint64(4))
    places = token_files.Places(64)
    for part in np.array_split(rng.permutation(hashes), 9):
        before = places.used
        assert not places.find(part).any()
        places.add(part)
        assert places.find(part).tolist() == list(range(before + 1, before + len(part) + 1))
    assert sorted(places.find(hashes)) == list(range(1, len(hashes) + 1))


def test_words_of_every_latin_letter(definition):
    """Accented words go with the plain ones, except for letters that become two characters."""
    tokenizer = token_files.WordTokenizer(definition)
    assert {"a", "Z", "é", "ß", "Ñ", "ő"} <= tokenizer.letters and "İ" not in tokenizer.letters
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    texts = [f"{c} x{c} {c}x {c}{d} {d}n{c}" for c, d in zip(letters, reversed(letters))]
    plain = Tokenizer.from_str(definition)
    assert encoded(tokenizer, texts) == [plain.encode(t, add_special_tokens=False).ids + [token_files.END_ID]
                                         for t in texts]


def test_memory_follows_the_words_met(definition, monkeypatch):
    learned = []
    learn = token_files.WordTokenizer.learn
    monkeypatch.setattr(token_files.WordTokenizer, "learn",
                        lambda self, keys, words: (learned.append(len(words)), learn(self, keys, words)))
    tokenizer = token_files.WordTokenizer(definition)
    assert len(tokenizer.places.hashes) <= 1 << 16
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in "xyz"]
    plain = Tokenizer.from_str(definition)
    assert encoded(tokenizer, [" ".join(words)]) == [plain.encode(" ".join(words), add_special_tokens=False).ids
                                                     + [token_files.END_ID]]
    assert sum(learned) == len(words) and max(learned) <= 8192
    assert len(tokenizer.places.hashes) <= 4 * len(words)


def test_tasks_get_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(definition):
        def run(batches):
            for batch in batches:
                n = pa.array([batch.nbytes] * batch.num_rows, pa.int64())
                ids = pa.array([[1]] * batch.num_rows, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], n, n, ids],
                                                 ["id", "part", "before", "n_tokens", "ids"])
        return run

    monkeypatch.setattr(token_files, "_encode", sizes)
    rows = spark.range(0, 300, 1, 1).selectExpr("id as doc_id", "repeat('long text ', 10000) as text")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    token_files.write_token_files(rows, str(tmp_path / "ids"), token_files.default_tokenizer(), by_id=False)
    assert spark.conf.get(key, None) == before
    found = spark.read.parquet(str(tmp_path / "ids")).selectExpr("count(*) n", "max(n_tokens) size").first()
    assert found.n == 300 and found.size < 5 << 20


def test_files_of_an_empty_table_and_of_clashing_columns(spark, tmp_path):
    schema = "doc_id long, text string, id string, part int, ids string"
    token_files.write_token_files(spark.createDataFrame([], schema), str(tmp_path / "none"),
                                  token_files.default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    rows = [(2, "b b", "x", 7, "y"), (1, None, "x", 7, "y"), (3, "", "x", 7, "y")]
    token_files.write_token_files(spark.createDataFrame(rows, schema), str(tmp_path / "some"),
                                  token_files.default_tokenizer())
    found = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("id").collect()
    assert [(r.id, r.start, r.n_tokens) for r in found] == [(1, 0, 1), (2, 1, 3), (3, 4, 1)]


def test_files_hold_dictionaries_and_a_page_index(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id as doc_id", "concat('word ', id % 7, ' more words') as text")
    token_files.write_token_files(rows, str(tmp_path / "ids"), token_files.default_tokenizer())
    columns = {}
    for path in glob.glob(str(tmp_path / "ids" / "*.parquet")):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns |= {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert {"PLAIN_DICTIONARY", "RLE_DICTIONARY"} & set(columns["ids"].encodings)
    assert columns["ids"].has_offset_index and columns["ids"].has_column_index


def test_checksums_cover_all_ids_of_a_document(definition):
    ids = pa.array([[1, 2, 70000], [1]], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array([5, 6]), pa.array([0, 3]), pa.array([3, 1]), ids],
                                       ["id", "start", "n_tokens", "ids"])
    found, = token_files._checksums([batch])
    assert found["ids_crc32"].to_pylist() == [
        zlib.crc32(b"\1\0\0\0\2\0\0\0" + (70000).to_bytes(4, "little")), zlib.crc32(b"\1\0\0\0")]
