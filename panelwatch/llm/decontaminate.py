"""Find benchmark items in training documents, allowing for small edits.

An item counts as leaked if some stretch of a document can be turned into it
with few single-character edits. An edit falls into one piece of the item at
most, so if the item is cut into one piece more than the edits allowed, at
least one piece occurs unchanged. One scan of a document looks for the pieces
of all items at once; each hit says where the item would have to lie, and the
edit distance there is computed with Myers' bit-parallel method, which handles
a whole column of the distance matrix as one integer.

The stretch has to consist of whole words, so that short items are not found
inside longer words. Scripts written without spaces have a boundary at every character.

Case and white space do not matter: both sides are put in lower case, with
single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import id_and_text, table

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 20
#: Items of fewer words and fewer characters than this are ordinary vocabulary, such as "yes".
ORDINARY_WORDS = 3
ORDINARY_CHARACTERS = 20
#: Letters and digits, except those of Thai, Lao, Burmese, Khmer, Chinese and Japanese, which run on without spaces.
WORD_CHARACTER = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")
#: Benchmark characters that one scan of the documents looks for.
BLOCK_CHARACTERS = 4_000_000
MATCH_SCHEMA = "doc_id long, item_id long, start int, edits int"


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def edit_distances(item: str, text: str, anchored: bool = False) -> Iterator[int]:
    """For each character of ``text``, the edits between ``item`` and the stretch that ends there.

    The stretch starts where that takes the fewest edits or, if ``anchored``, where the text starts.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    for char in text:
        same = places.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(rises & last) - bool(falls & last)
        rises, falls = (rises << 1 | anchored) & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        yield edits


def between_words(text: str, at: int) -> bool:
    """Whether no word of the text goes on across this place."""
    return not (at and WORD_CHARACTER.match(text, at - 1) and WORD_CHARACTER.match(text, at))


def best_match(item: str, text: str, most: int, low: int, high: int) -> tuple[int, int] | None:
    """Start and edits of the stretch of whole words between ``low`` and ``high`` that is closest to ``item``.

    None if more than ``most`` edits are needed. Between equally close ones, the one that ends first counts.
    """
    best = None
    for end, least in enumerate(edit_distances(item, text[low:high]), low + 1):
        if least > most or best and least >= best[1] or not between_words(text, end):
            continue
        backwards = text[max(low, end - len(item) - most) : end][::-1]
        for length, edits in enumerate(edit_distances(item[::-1], backwards, anchored=True), 1):
            if edits <= most and (best is None or edits < best[1]) and between_words(text, end - length):
                best = end - length, edits
    return best


class ItemMatcher:
    """Looks for a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], characters_per_edit: int = CHARACTERS_PER_EDIT):
        self.items = items
        self.most = [len(text) // characters_per_edit for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            count = self.most[i] + 1
            for k in range(count):
                start, end = k * len(text) // count, (k + 1) * len(text) // count
                pieces.setdefault(text[start:end], []).append((i, end))
        self.finder = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.finder.add_word(piece, places)
        self.finder.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int]]:
        """Start and number of edits of the best match of each item found in a normalised text."""
        starts: dict[int, list[int]] = {}
        found: dict[int, tuple[int, int]] = {}
        for end, places in self.finder.iter(text):
            for i, piece_end in places:
                start = end + 1 - piece_end
                if self.most[i]:
                    starts.setdefault(i, []).append(start)
                elif i not in found and between_words(text, start) and between_words(text, end + 1):
                    found[i] = start, 0  # the only piece is the whole item
        for i, guesses in starts.items():
            item, most = self.items[i][1], self.most[i]
            searched = None
            for guess in sorted(set(guesses)):
                if searched is not None and guess <= searched + most:
                    continue  # the stretch searched last reaches far enough for this start too
                searched = guess
                best = best_match(item, text, most, max(0, guess - most), guess + 2 * most + len(item))
                if best and (i not in found or best[1] < found[i][1]):
                    found[i] = best
        return found


def is_ordinary(item: str, words: int = ORDINARY_WORDS, characters: int = ORDINARY_CHARACTERS) -> bool:
    """Whether an item is too short to tell a leak from ordinary vocabulary."""
    item = normalised(item)
    return len(item) < characters and len(item.split()) < words


def ordinary_items(benchmark: DataFrame, words: int = ORDINARY_WORDS) -> DataFrame:
    """The benchmark rows for which ``drop_leaks`` drops no document; null and empty texts are among them."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([is_ordinary(text or "", words) for text in batch["text"].to_pylist()], pa.bool_()))

    return benchmark.mapInArrow(choose, benchmark.schema)


def _blocks(benchmark: DataFrame, characters: int) -> Iterator[list[tuple[int, str]]]:
    """The items in normal form, in blocks of bounded size; items repeated within a block count once."""
    block: dict[tuple[int, str], None] = {}
    size = 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        item = row["item_id"], normalised(row["text"])
        if item in block or not item[1]:
            continue
        block[item] = None
        size += len(item[1])
        if size >= characters:
            yield list(block)
            block, size = {}, 0
    if block:
        yield list(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Every benchmark item found in every document.

    Returns ``doc_id``, ``item_id``, ``start`` (character of the normalised
    text at which the best match starts) and ``edits``, one row per pair of
    document row and item. Null or empty texts on either side match nothing. The
    benchmark is the query set: it is taken in blocks of bounded size, each of
    which is sent to all documents.
    """
    found = docs.where("false").selectExpr("doc_id", "0L as item_id", "0 as start", "0 as edits")
    for items in _blocks(benchmark, block_characters):

        def search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]] = items) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(items)
            for batch in batches:
                rows = [
                    (doc_id, items[i][0], start, edits)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for i, (start, edits) in matcher.matches(normalised(text)).items()
                ]
                columns = list(zip(*rows)) or [[]] * 4
                types = pa.int64(), pa.int64(), pa.int32(), pa.int32()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "edits"])

        found = found.unionByName(id_and_text(docs).mapInArrow(search, MATCH_SCHEMA))
    return found


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS, ordinary_words: int = ORDINARY_WORDS) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Items that ``ordinary_items`` lists do not count: an answer such as "yes"
    would cost most of the corpus. With ``ordinary_words`` 0, all items count.

    Each row is judged by its own text, so rows without ``doc_id`` or with a
    repeated one need no special care, and no text is shuffled.
    """
    for block in _blocks(benchmark, block_characters):
        items = [item for item in block if not is_ordinary(item[1], ordinary_words)]

        def keep(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]] = items) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(items)
            for batch in batches:
                clean = [not matcher.matches(normalised(text or "")) for text in batch["text"].to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
