"""Token ids of documents in Parquet files that can be read in part.

Each row holds one document's ids as a list column.  Few distinct ids occur in a row
group, so dictionary encoding packs them into a few bits each; counts and offsets rise
slowly and are delta encoded.  Small pages with a page index let a reader fetch the ids
of a few documents, or only the counts, without touching the rest of a file.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.text_arrays import SYMBOLS_ANY_CASE, split_words, text_chunks
from feedworks.session import run_dir, session_setting

END_ID = 1
CACHED_WORDS = 1_500_000
# What a task holds at once, besides the words it remembers: a batch of texts from Spark, the
# part of it that is cut into words, and the new words that the tokenizer is given.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
LEARNED_AT_ONCE = 8192

BYTES = np.arange(256)
LETTER = np.isin(BYTES | 0x20, np.arange(ord("a"), ord("z") + 1)) & (BYTES < 0x80)
DIGIT = np.isin(BYTES, np.arange(ord("0"), ord("9") + 1))
PUNCTUATION = (BYTES > 0x20) & (BYTES < 0x7F) & ~LETTER & ~DIGIT
OPENING = PUNCTUATION & (BYTES != ord("'"))
# Words are cut between a byte of the first kind and one of the second.
CUTS = [(LETTER, PUNCTUATION), (OPENING, LETTER), (DIGIT, LETTER | DIGIT | PUNCTUATION),
        (LETTER | PUNCTUATION, DIGIT)]
PARTED = tuple(sum(kinds[side].astype(np.uint8) << bit for bit, kinds in enumerate(CUTS)) for side in (0, 1))

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


class Places:
    """Numbers 64-bit hashes from 1 in the order in which they are added; find gives 0 for others.

    An open table that is probed for many hashes at once, which needs neither sorting nor a Python
    object for each.  A chunk of texts may hold more than CACHED_WORDS words, so it can grow.
    """

    def __init__(self, size: int = 1 << 16):
        self.used = 0
        self.hashes, self.numbers = np.zeros(size, np.uint64), np.zeros(size, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        last = len(self.hashes) - 1
        at = (hashes & np.uint64(last)).astype(np.int64)
        found = np.where(self.hashes[at] == hashes, self.numbers[at], 0)
        rest = np.flatnonzero((found == 0) & (self.numbers[at] != 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & last
            slots = at[rest]
            same = self.hashes[slots] == hashes[rest]
            found[rest[same]] = self.numbers[slots[same]]
            rest = rest[~same & (self.numbers[slots] != 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Take in distinct new hashes."""
        size = len(self.hashes)
        while 2 * (self.used + len(hashes)) > size:
            size *= 2
        if size > len(self.hashes):
            held = np.flatnonzero(self.numbers)
            old = self.hashes[held[np.argsort(self.numbers[held])]]
            self.__init__(size)
            for k in range(0, len(old), 1 << 16):
                self.add(old[k:k + (1 << 16)])
        last = len(self.hashes) - 1
        numbers = np.arange(self.used + 1, self.used + len(hashes) + 1, dtype=np.int32)
        at = (hashes & np.uint64(last)).astype(np.int64)
        rest = np.arange(len(hashes))
        while len(rest):
            free = rest[self.numbers[at[rest]] == 0]
            self.hashes[at[free]], self.numbers[at[free]] = hashes[free], numbers[free]
            rest = rest[self.numbers[at[rest]] != numbers[rest]]
            at[rest] = (at[rest] + 1) & last
        self.used += len(hashes)


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    This holds for tokenizers that drop white space and case, take every digit by itself and join
    letters with punctuation only after an apostrophe: the ids of a text are then those of its
    parts in a row.  Special tokens may break these rules, so texts next to one are cut at white
    space only.  Up to CACHED_WORDS words are remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.letters = self.joining_letters()
        self.forget()

    def forget(self) -> None:
        """Start with END_ID as the only entry, at place 0."""
        self.places = Places()
        self.ids = np.full(1 << 16, END_ID, np.int32)
        self.bounds = np.ones(1 << 14, np.int32)
        self.bounds[0] = 0

    def joining_letters(self) -> frozenset[str]:
        """Latin letters that never part a word: all but those that the tokenizer rewrites with a mark."""
        letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
        tried = self.tokenizer.encode([f"{c}a{c}" for c in letters], is_pretokenized=True, add_special_tokens=False)
        ends = np.array(tried.word_ids, np.int64)[self.ends_word[np.array(tried.ids, np.int64)]]
        once = np.bincount(ends, minlength=len(letters)) == 1
        return frozenset(c for c, joins in zip(letters, once) if joins)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in a row, how many each has, and the order in which they stand.

        Words of Latin letters are encoded as one text, which is faster.  Each ends with the first
        of its ids that marks a word's end; for tokenizers without such ids, all go the other way.
        """
        plain = np.array([word.isalpha() and (word.isascii() or self.letters.issuperset(word))
                          for word in words], bool)
        whole, = self.tokenizer.encode_batch_fast(
            [" ".join(word for word, joined in zip(words, plain) if joined)], add_special_tokens=False)
        ids = np.array(whole.ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != plain.sum():
            plain[:], ids, ends = False, ids[:0], ends[:0]
        other = self.tokenizer.encode([word for word, joined in zip(words, plain) if not joined],
                                      is_pretokenized=True, add_special_tokens=False)
        order = np.argsort(~plain, kind="stable")
        counts = np.concatenate((np.diff(ends, prepend=0), np.bincount(
            np.array(other.word_ids, np.int64), minlength=len(words) - len(ends))))
        return np.concatenate((ids, np.array(other.ids, np.int32))), counts, order

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, counts, order = self.encode_words(words)
        n = self.places.used + 1
        used = int(self.bounds[n])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while len(self.bounds) < n + len(words) + 1:
            self.bounds = np.concatenate((self.bounds, np.zeros_like(self.bounds)))
        self.ids[used:used + len(ids)] = ids
        self.bounds[n + 1:n + len(words) + 1] = used + np.cumsum(counts)
        self.places.add(keys[order])

    def encode(self, texts) -> tuple[pa.Array, np.ndarray]:
        """Ids of all texts in a row, each text followed by END_ID, and their bounds."""
        data = texts.data.tobytes()
        if any(token in data for token in self.special):
            words = split_words(texts)
        else:
            words = split_words(texts, symbols=SYMBOLS_ANY_CASE, parted=PARTED)
        place = self.places.find(words.hashes)
        new = np.flatnonzero(place == 0)
        if len(new):
            keys, first = np.unique(words.hashes[new], return_index=True)
            if self.places.used + len(keys) > CACHED_WORDS:
                self.forget()
                new = np.arange(len(words.hashes))
                keys, first = np.unique(words.hashes, return_index=True)
            for k in range(0, len(keys), LEARNED_AT_ONCE):
                at = new[first[k:k + LEARNED_AT_ONCE]]
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist())
                self.learn(keys[k:k + LEARNED_AT_ONCE], [data[start:end].decode() for start, end in spans])
            place[new] = self.places.find(words.hashes[new])
        ends = words.bounds[1:]
        known = pa.ListArray.from_arrays(pa.array(self.bounds[:self.places.used + 2]), pa.array(self.ids))
        found = known.take(pa.array(np.insert(place, ends, 0)))
        bounds = found.offsets.to_numpy()[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))]
        return found.values, bounds.astype(np.int64)


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _encode(definition):
    """Ids of each text, with the number of ids before it in its partition."""
    def run(batches):
        text = definition.value
        key = zlib.crc32(text.encode())
        tokenizer = _TOKENIZERS.get(key) or _TOKENIZERS.setdefault(key, WordTokenizer(text))
        before = 0
        for batch in batches:
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                ids, bounds = tokenizer.encode(texts)
                rows = batch.slice(texts.first_row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("part"), pa.array(before + bounds[:-1]),
                     pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), ids)],
                    ["id", "part", "before", "n_tokens", "ids"])
                before += int(bounds[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", by_id: bool = True) -> None:
    """Write (id, part, before, n_tokens, ids) for each row of ``docs`` to Parquet files.

    Rows are written in ascending order of id, nulls first and equal ids by a hash of
    the text; with ``by_id`` off they keep the order in which they are read.  ``part``
    numbers the files in that order and ``before`` counts the ids before a document in
    its file.  A null or empty text has only the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    if by_id:
        order = ["id", F.xxhash64("text")]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows = rows.withColumn("part", F.spark_partition_id())
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, part int, before bigint, "
              "n_tokens bigint, ids array<int>")
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        rows.mapInArrow(_encode(definition), schema).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of each document; ``start`` counts all ids before it."""
    rows = spark.read.parquet(path)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("first")))
    return (rows.join(F.broadcast(parts), "part")
            .select("id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        values = memoryview(ids.values.to_numpy(zero_copy_only=True).astype("<u4")).cast("B")
        bounds = (ids.offsets.to_numpy() * 4).tolist()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["id", "start", "n_tokens", "ids_crc32"])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_report(spark, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the files."""
    path = run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer())
    rows = read_token_files(spark, path)
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_checksums, f"id {id_type}, start bigint, n_tokens bigint, "
                                        "ids_crc32 bigint").withColumnRenamed("id", "doc_id"))
