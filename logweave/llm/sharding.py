"""Assign rows to storage shards by weighted hash draws down a tree.

Shards sit in racks and racks in regions.  At each level a row draws a number for
every branch, exponentially distributed with the branch's weight as rate, and
follows the smallest: branches receive rows in proportion to their weights.
Weight that is added later is a branch of its own next to the old ones, under the
same region and rack.  A row either finds the added draw the smallest and follows
it down to the new shard, or keeps its place: growth moves rows only into what
was added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, number_in_groups
from logweave.session import table_path

SHARDS = 40
ROW_BYTES = 16


@dataclass(frozen=True)
class Branch:
    """A region, rack or shard; a shard has no branches and carries its number."""

    name: str
    weight: float
    branches: tuple[Branch, ...] = field(default=())
    shard: int = -1


def even_tree(shards: int, racks: int = 5, regions: int = 2, weight: float = 1.0) -> Branch:
    """``shards`` equal shards, dealt to racks and regions in order of their number."""
    def group(members: list[Branch], parts: int, name: str) -> tuple[Branch, ...]:
        size = -(-len(members) // parts)
        cut = [members[i : i + size] for i in range(0, len(members), size)]
        return tuple(Branch(f"{name}{i}", sum(b.weight for b in c), tuple(c)) for i, c in enumerate(cut))

    leaves = [Branch(f"shard{i}", weight, shard=i) for i in range(shards)]
    top = group(list(group(leaves, racks * regions, "rack")), regions, "region")
    return Branch("root", sum(b.weight for b in top), top)


def grown(tree: Branch, shard: int, region: str, rack: str, weight: float = 1.0) -> Branch:
    """The tree with one more shard: its weight enters every level as a new branch."""
    leaf = Branch(f"shard{shard}", weight, shard=shard)
    added = Branch(f"{region}+{shard}", weight, (Branch(f"{rack}+{shard}", weight, (leaf,)),))
    return Branch(tree.name, tree.weight + weight, (*tree.branches, added))


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """-ln(u) / weight with u in (0, 1) from 52 hash bits of the key and the branch name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, name), 12)
    return -F.log((bits.cast("double") + 0.5) / float(2**52)) / weight


def shard_of(key: Column, tree: Branch) -> Column:
    """The shard number of a key: down the branch with the smallest draw, level by level.

    All shards of the tree lie equally deep.
    """
    nodes, at = [tree], F.lit(0)
    while nodes[0].branches:
        below = [b for node in nodes for b in node.branches]
        numbers = iter(range(len(below)))
        choices = F.array(*(
            F.array(*(
                F.struct(F.lit(b.name).alias("name"), F.lit(float(b.weight)).alias("weight"),
                         F.lit(next(numbers)).alias("at"))
                for b in node.branches
            ))
            for node in nodes
        ))
        drawn = F.transform(
            F.element_at(choices, at + 1),
            lambda b: F.struct(_draw(key, b["name"], b["weight"]).alias("draw"), b["at"].alias("at")),
        )
        nodes, at = below, F.array_min(drawn)["at"]
    return F.element_at(F.array(*(F.lit(node.shard) for node in nodes)), at + 1)


def assign_shards(df: DataFrame, key: str, tree: Branch, larger: Branch | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard, without gaps) and ``grown_shard``
    (the shard under ``larger``, else null).

    Equal keys share a shard; a null key is a key like any other.  Columns of these
    names in ``df`` are replaced.
    """
    df = df.drop("shard", "slot", "grown_shard")
    placed = df.withColumn("shard", shard_of(F.col(key), tree)).withColumn(
        "grown_shard", shard_of(F.col(key), larger) if larger else F.lit(None).cast("int")
    )
    return number_in_groups(placed, ["shard"], [key], "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows as one Parquet folder per shard."""
    df.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the ``documents`` table by doc_id, and show where one more shard takes rows."""
    corpus_session(spark)
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = even_tree(SHARDS)
    shards = assign_shards(docs, "doc_id", tree, grown(tree, SHARDS, "region1", "rack9"))
    return shards.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
