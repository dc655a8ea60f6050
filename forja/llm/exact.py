"""Exact de-duplication of documents, ignoring white space.

Texts are compared as whole byte strings. Equal texts share their length and a content
hash, so those two decide which partition owns a text; the owner keeps its texts in a
compressed radix tree whose end nodes hold the document that stays. Copies are merged
by the same tree on the map side first, so a text that fills a third of the table reaches
its owner once per input batch and not once per document.
"""

from __future__ import annotations

import hashlib
import pickle
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forja.llm.common import WHITE, first_of_groups, numbered

# Bytes of text one tree holds in memory before a subtree is moved to a temporary file.
TREE_BYTES = 64 << 20

_MERGED = ("length long, hash long, body binary, n_chars long, owner long, n_rows long")


class _Node:
    __slots__ = ("label", "children", "value", "spilled")

    def __init__(self, label: bytes, value: tuple | None = None) -> None:
        self.label, self.value = label, value
        self.children: dict[int, _Node] = {}
        self.spilled = None


class TextTree:
    """Compressed radix tree from byte strings to ``(-n_chars, no id, id, n_rows)``.

    The smaller value is the row that stays: most code points, then smallest id, with a
    missing id last. When the labels exceed ``limit`` bytes, the heaviest subtree below
    the first fork is written to a temporary file; later strings that lead there are
    appended to it, and ``items`` builds it again on its own. One string longer than the
    limit is still held whole.
    """

    def __init__(self, limit: int = TREE_BYTES) -> None:
        self.root, self.limit, self.held = _Node(b""), limit, 0

    def add(self, key: bytes, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], value)
                self.held += len(key) - at + 200
                if self.held > self.limit:
                    self._spill()
                return
            if child.spilled is not None:
                pickle.dump((key, value), child.spilled)
                return
            if not key.startswith(child.label, at):
                shared = _shared(child.label, key[at:at + len(child.label)])
                fork = _Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                node.children[key[at]] = child = fork
            at += len(child.label)
            node = child
        node.value = value if node.value is None else _merge(node.value, value)

    def _spill(self) -> None:
        """Move the heaviest subtree below the first fork to a file."""
        node, path = self.root, b""
        while len(node.children) == 1 and node.value is None:
            (node,) = node.children.values()
            path += node.label
        live = [c for c in node.children.values() if c.spilled is None]
        if len(node.children) < 2 and node.value is None or not live:
            return
        heaviest = max(live, key=_weight)
        self.held -= _weight(heaviest)
        stub = _Node(heaviest.label[:1])
        stub.spilled = tempfile.TemporaryFile()
        for key, value in _walk(heaviest, path):
            pickle.dump((key, value), stub.spilled)
        for inner in _stubs(heaviest):  # moved earlier, when the first fork lay deeper
            inner.spilled.seek(0)
            shutil.copyfileobj(inner.spilled, stub.spilled)
            inner.spilled.close()
        node.children[heaviest.label[0]] = stub

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every string with its merged value."""
        yield from _walk(self.root, b"")
        for node in _stubs(self.root):
            part = TextTree(self.limit)
            node.spilled.seek(0)
            while (record := _load(node.spilled)) is not None:
                part.add(*record)
            node.spilled.close()
            yield from part.items()


def _load(file) -> tuple | None:
    try:
        return pickle.load(file)
    except EOFError:
        return None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _merge(a: tuple, b: tuple) -> tuple:
    return (*min(a[:3], b[:3]), a[3] + b[3])


def _weight(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        if node.spilled is None:
            total += len(node.label) + 200
        stack += node.children.values()
    return total


def _stubs(top: _Node) -> Iterator[_Node]:
    """The nodes whose subtrees are in files."""
    stack = [top]
    while stack:
        node = stack.pop()
        stack += node.children.values()
        if node.spilled is not None:
            yield node


def _walk(top: _Node, path: bytes) -> Iterator[tuple[bytes, tuple]]:
    stack = [(top, path)]
    while stack:
        node, path = stack.pop()
        path += node.label
        if node.value is not None:
            yield path, node.value
        stack += [(child, path) for child in node.children.values() if child.spilled is None]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    columns = batch.to_pydict()
    return zip(columns["length"], columns["hash"], columns["body"], columns["n_chars"], columns["owner"],
               columns["n_rows"])


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and input batch."""
    for batch in batches:
        tree, keys = TextTree(limit=1 << 62), {}
        for length, code, body, n_chars, owner, n_rows in _rows(batch):
            tree.add(body, (-n_chars, owner is None, owner or 0, n_rows))
            keys[body] = (length, code)
        rows = [(*keys[body], body, -v[0], None if v[1] else v[2], v[3]) for body, v in tree.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3])],
            ["length", "hash", "body", "n_chars", "owner", "n_rows"]) if rows else batch.slice(0, 0)


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text that this partition owns."""
    tree = TextTree()
    for batch in batches:
        for _, _, body, n_chars, owner, n_rows in _rows(batch):
            tree.add(body, (-n_chars, owner is None, owner or 0, n_rows))
    rows = []
    for body, value in tree.items():
        if value[3] > 1:
            rows.append((hashlib.sha256(body).hexdigest(), None if value[1] else value[2], value[3]))
        if len(rows) >= 10_000:
            yield _group_batch(rows)
            rows = []
    yield _group_batch(rows)


def _group_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()])],
        ["sha", "owner", "n_rows"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that stays:
    most code points in the original text, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space. A NULL text counts as empty, and
    empty texts are equal to each other. Rows that repeat an id stay or go together. A row
    with a NULL id stays only where its whole group has none. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = F.regexp_replace(text, WHITE, "")
    rows = docs.select(F.octet_length(body).cast("long").alias("length"), F.xxhash64(body).alias("hash"),
                       body.cast("binary").alias("body"), F.length(text).cast("long").alias("n_chars"),
                       F.col(id_col).cast("long").alias("owner"), F.lit(1).cast("long").alias("n_rows"))
    groups = (rows.mapInArrow(_merge_batches, _MERGED)
              .repartition("length", "hash")
              .mapInArrow(_owners, "sha string, owner long, n_rows long"))
    members = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(body.cast("binary"), 256).alias("text_sha256"))
    grouped = F.col("n_rows").isNotNull()
    keep_id = F.when(grouped, F.col("owner")).otherwise(F.col("doc_id"))
    return (members.join(groups, F.col("text_sha256") == F.col("sha"), "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("n_rows", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The row with most code points stays, then the one with the smallest id. Rows are told
    apart even if they repeat an id or have none.
    """
    rows = numbered(docs)
    groups = exact_groups(rows, id_col="_row").select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return first_of_groups(rows, groups, -F.coalesce(F.length("text"), F.lit(0)))
