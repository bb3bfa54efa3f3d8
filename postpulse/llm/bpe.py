"""Encode documents with a word-level BPE vocabulary and decode them again.

Texts are cut at white space; each piece's tokens depend on nothing outside
it.  Pieces that are frequent in the corpus are looked up in a compiled
automaton (see ``lexicon``), all others are merged pair by pair, with the same
result.  Each distinct piece of a block of texts is encoded once, and all of
them together.  The vocabulary file is a ``tokenizers`` JSON file whose words are
normalised (NFC, lower case), split by its pattern and end in a suffix.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks
from postpulse.llm.lexicon import Lexicon, compile_lexicon
from postpulse.llm.stored import written
from postpulse.sources.storage import checkpoint_root

#: Frequent pieces compiled into the automaton; any number gives the same tokens.
LEXICON_WORDS = 32_768
#: Bytes of text that a worker encodes at once.
ENCODED_BYTES = 4 << 20

#: Words of more bytes are merged one by one.
LONG_WORD = 64

#: Stands between pieces that are handled as one text; no piece holds white space.
PIECE_END = "\n"
SPACE = pa.scalar(" ", pa.large_string())

_NEVER = 1 << 30
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, not to the vocabulary's pattern
_PIECES = regex.compile(r"[^\t-\r \x85\xa0  -     　]+")


def cut(text: str) -> list[str]:
    """The pieces of a text between white space."""
    return _PIECES.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings (none null), end to end, and the length of each."""
    data = b"".join(strings.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(data, np.uint8), pc.binary_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)


def run_places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """The vocabulary's rules for one piece at a time."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model = rules["model"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        ids, end, letters = model["vocab"], model["end_of_word_suffix"], byte_letters()
        tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.large_string())
        self.names = pa.array([str(i) for i in range(len(self.tokens))], pa.large_string())
        self._inner = np.array([ids[c] for c in letters])
        self._final = np.array([ids[c + end] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._made = np.array([ids[a + b] for a, b in pairs])
        keys = np.array([(ids[a] << 20) | ids[b] for a, b in pairs])
        self._pair_ranks = np.argsort(keys)
        self._pairs = keys[self._pair_ranks]
        self._split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|" + PIECE_END)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece; no piece may hold white space."""
        ids, starts, sizes = self.encode_all(pieces)
        ids = ids.tolist()
        return [ids[i : i + n] for i, n in zip(starts.tolist(), sizes.tolist(), strict=True)]

    def encode_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where each piece's ids start and how many there are."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        words = pa.array([*self._words(pieces), PIECE_END], pa.large_string()).dictionary_encode()
        ids, starts, sizes = self._merge(words.dictionary)
        places = words.indices.to_numpy()
        ends = np.cumsum(sizes[places])
        bounds = np.r_[0, ends[places == words.dictionary.index(PIECE_END).as_py()]]
        return ids[run_places(starts[places], sizes[places])], bounds[:-1], np.diff(bounds)

    def _words(self, pieces: list[str]) -> list[str]:
        """The normalised words of all pieces, with ``PIECE_END`` between pieces; a special token is one word after a space."""
        # White space joins with no letter and parts words, so the pieces can be treated as one text.
        text, words = PIECE_END.join(pieces), []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self.special:
                words.append(" " + part)
            else:
                # Lower case letter by letter: a final sigma is not treated apart.
                words += self._split.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of distinct words, as in ``encode_all``; ``PIECE_END`` has none.

        In each round every word merges its lowest-ranked pair, the leftmost among equals.
        """
        data, lengths = string_bytes(words)
        begin = data[np.cumsum(lengths) - lengths]
        apart = (lengths > LONG_WORD) | (begin == ord(" ")) | (begin == ord(PIECE_END))
        done = []
        for k in np.flatnonzero(apart).tolist():
            word = words[k].as_py()
            if word != PIECE_END:
                found = [self.special[word[1:]]] if word[0] == " " else self._merge_long(word.encode())
                done.append((np.array([k]), np.array([len(found)]), np.array(found)))
        number, data = np.flatnonzero(~apart), data[~np.repeat(apart, lengths)]
        sizes = lengths[number]
        starts = np.cumsum(sizes) - sizes
        last = starts + sizes - 1
        ids = self._inner[data]
        ids[last] = self._final[data[last]]
        # A symbol's rank is that of the pair it begins; the last of a word begins none.
        ranks = np.full(len(ids), _NEVER, np.int64)
        begins = np.delete(np.arange(len(ids)), last)
        ranks[begins] = self._ranks(ids[begins], ids[begins + 1])
        while len(number):
            # The place breaks ties, so the minimum is the leftmost of the lowest.
            best = np.minimum.reduceat((ranks << 32) | np.arange(len(ids)), starts)
            going = (best >> 32) < _NEVER
            at = (best & 0xFFFFFFFF) - starts
            if not going.all():
                moving = np.repeat(going, sizes)
                done.append((number[~going], sizes[~going], ids[~moving]))
                ids, ranks = ids[moving], ranks[moving]
                number, sizes, at, best = number[going], sizes[going], at[going], best[going]
                starts = np.cumsum(sizes) - sizes
            at += starts
            ids[at] = self._made[best >> 32]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, ranks = ids[keep], ranks[keep]
            # Each word has lost one symbol, and only the pairs on both sides of its new one have changed.
            earlier = np.arange(len(number))
            at, starts, sizes = at - earlier, starts - earlier, sizes - 1
            ranks[at] = _NEVER
            changed = np.concatenate([at[at > starts] - 1, at[at < starts + sizes - 1]])
            ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        if not done:
            return ids, starts, sizes
        numbers, counts, ids = (np.concatenate(parts) for parts in zip(*done, strict=True))
        starts[numbers], sizes[numbers] = np.cumsum(counts) - counts, counts
        return ids, starts, sizes

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 20) | right
        places = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[places] == keys, self._pair_ranks[places], _NEVER)

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, with its pairs in a heap."""
        ids = [*self._inner[list(word[:-1])].tolist(), int(self._final[word[-1]])]
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        ranks = self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, (ids[i], ids[i + 1])) for i, rank in enumerate(ranks) if rank < _NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = int(self._made[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = (ids[left], ids[after[left]])
                    rank = int(self._ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if rank < _NEVER:
                        heapq.heappush(heap, (rank, left, pair))
        return [i for i in ids if i >= 0]


def encode_texts(texts: list[str], rules: WordBpe, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, and the bounds of each text's."""
    cuts = [pa.array(cut(text), pa.large_string()) for text in texts]
    pieces = pa.concat_arrays(cuts).dictionary_encode()
    places = lexicon.places(*string_bytes(pieces.dictionary))
    rare = places < 0
    merged, starts, sizes = rules.encode_all(pieces.dictionary.filter(pa.array(rare)).to_pylist())
    # The lexicon's ids come first, then those merged here.
    ids = np.concatenate([lexicon.ids, merged])
    first, count = lexicon.offsets[places], lexicon.offsets[places + 1] - lexicon.offsets[places]
    first[rare], count[rare] = starts + len(lexicon.ids), sizes
    order = pieces.indices.to_numpy()
    ends = np.r_[0, np.cumsum(count[order])]
    return ids[run_places(first[order], count[order])], ends[np.r_[0, np.cumsum([len(c) for c in cuts])]]


def _count_pieces(batches):
    """How often each piece occurs in a block; the blocks' counts are added up by Spark."""
    for batch in batches:
        for _, data, _ in blocks(batch.column(0), batch.column(0), 8 << 20):
            counts = pa.array(cut(bytes(data).decode())).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], ["piece", "n"])


def build_lexicon(texts: DataFrame, vocabulary: str, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent pieces of all texts, at most ``words``, and hand the file to every executor; its name is returned.

    Executors that join later, in place of lost ones, fetch it as well.
    """
    spark = texts.sparkSession
    # A text's end is a space in a block of texts, so no piece spans two texts.
    spaced = texts.select(F.concat(F.col(texts.columns[0]), F.lit(" ")).alias("text"))
    counts = spaced.mapInArrow(_count_pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    # Pieces are taken by steps of frequency, as many steps as fit: that needs no sort of all pieces in one place.
    short = written(counts.where(F.length("piece").between(1, 64)).select("piece", F.floor(F.log2("n") * 8).alias("step")))
    steps, least = short.groupBy("step").count().collect(), None
    for step, n in sorted(steps, reverse=True):
        words -= n
        if words < 0:
            break
        least = step
    rules = WordBpe(vocabulary)
    pieces = [r["piece"] for r in short.where(F.col("step") >= F.lit(least)).select("piece").collect()]
    compiled = compile_lexicon({p.encode(): ids for p, ids in zip(pieces, rules.encode(pieces), strict=True)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(compiled)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
                     with_tokens: bool = True) -> DataFrame:
    """One row per document: ``id_column, n_tokens, ids_sha256, decoded_sha256`` and, on request, ``ids`` and ``decoded``.

    ``ids`` are the token ids of the whole text; ``decoded`` their tokens, joined
    by one space, which is how the vocabulary is decoded.  The hashes are of the
    decimal ids joined by one space and of the decoded text.  A null text counts
    as empty and has no tokens.
    """
    spark: SparkSession = documents.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    name = build_lexicon(texts.select("text"), vocabulary)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches):
        rules, lexicon = WordBpe(shared.value), Lexicon(SparkFiles.get(name))
        for batch in batches:
            for ids, data, ends in blocks(batch.column(0), batch.column(1), ENCODED_BYTES):
                tokens, bounds = encode_texts([bytes(data[i:j]).decode() for i, j in zip(ends[:-1], ends[1:], strict=True)], rules, lexicon)
                encoded, decoded = (pc.binary_join(pa.LargeListArray.from_arrays(bounds, words.take(pa.array(tokens))), SPACE)
                                    for words in (rules.names, rules.tokens))
                hashes = [pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]) for texts in (encoded, decoded)]
                out = [pa.array(ids, pa.int64()), pa.array(np.diff(bounds)), *hashes]
                if with_tokens:
                    out += [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32())), decoded.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(out, ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: len(out)])

    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_tokens
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
