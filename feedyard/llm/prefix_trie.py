"""Prefix trie of conversations: which beginnings conversations share, and what sharing them saves.

1. Every conversation becomes a path of keys, one per turn: the hash of the key before and the turn.
2. Equal conversations collapse into one weighted sequence, named by its smallest id.
3. Sequences that end where no other goes on are the leaves, found by an anti-join with the proper prefixes.
4. The nodes are the prefixes of the sequences, with the sequences' weights added up.
5. Sums over subtrees take no walk through the tree: each node is given to one leaf below it, so every leaf holds
   the end of its own path, and passes the sum of that part on to all prefixes above.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import stage

IDS_PER_BLOCK = 1000


def path_of(turns) -> tuple[list[bytes], list[int]]:
    """A 128-bit key per prefix of the conversation, beginning with the empty one, and the UTF-8 bytes of each prefix's last text."""
    keys, sizes = [b""], [0]
    for role, text in turns:
        role, text = (role or "").encode(), (text or "").encode()
        keys.append(hashlib.blake2b(keys[-1] + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest())
        sizes.append(len(text))
    return keys, sizes


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, keys, sizes`` of every conversation (see :func:`path_of`)."""

    def follow(batches):
        for batch in batches:
            paths = [path_of(zip(roles, texts)) for roles, texts in zip(batch["roles"], batch["texts"])]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "keys": [p[0] for p in paths], "sizes": [p[1] for p in paths]})

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.select("conv_id", turns["role"].alias("roles"), turns["text"].alias("texts")).mapInPandas(
        follow, "conv_id long, keys array<binary>, sizes array<long>")


def _subtree_sums(leaves: DataFrame) -> DataFrame:
    """``key, saved`` for every prefix of the leaves ``keys, own`` (``own``: depth and saving of each node given to the leaf)."""

    def add(batches):
        for batch in batches:
            out = []
            for keys, depths, savings in zip(batch["keys"], batch["depths"], batch["savings"]):
                own = np.zeros(len(keys), np.int64)
                own[np.asarray(depths, int)] = savings
                out.append(np.cumsum(own[::-1])[::-1])
            yield pd.DataFrame({"key": np.concatenate(batch["keys"].tolist()), "saved": np.concatenate(out)})

    return leaves.select("keys", F.col("own.depth").alias("depths"), F.col("own.saving").alias("savings")).mapInPandas(
        add, "key binary, saved long").groupBy("key").agg(F.sum("saved").alias("saved"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``paths`` (see :func:`conversation_paths`):

    * ``key``; ``conv_id``, the smallest of the conversations that begin with it; ``depth``, its number of turns;
    * ``parent_conv_id``: ``conv_id`` of the prefix one turn shorter, null for the empty one;
    * ``n_convs``, ``n_children``: conversations that begin with it, prefixes one turn longer;
    * ``n_leaves``: prefixes in its subtree, itself included, that no conversation continues;
    * ``saved_tokens``: bytes of text that needn't be read again in its subtree when each node is read once.

    ``conv_id`` should be unique: rows that share an id are conversations of their own but may hide each other's
    sequence. Null turn lists are conversations without turns, which begin with the empty prefix only. An empty table gives an
    empty result.
    """
    end = F.element_at("keys", -1)
    sequences = stage(paths.groupBy(end.alias("end")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first(F.struct("keys", "sizes")).alias("path")
    ).select("end", "n", "first", "path.*"), "sequences")
    shorter = sequences.select(F.explode(F.slice("keys", 1, F.size("keys") - 1)).alias("end")).distinct()
    leaves = sequences.join(shorter, "end", "left_anti").select("end", F.lit(True).alias("leaf"))
    marked = stage(sequences.join(leaves, "end", "left"), "marked-sequences")

    steps = F.transform("keys", lambda key, i: F.struct(
        key.alias("key"), i.alias("depth"), F.get("keys", i - 1).alias("parent"), F.get("sizes", i).alias("size")))
    nodes = stage(marked.select("n", "first", "leaf", F.inline(steps)).groupBy("key", "depth", "parent", "size").agg(
        F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("first"))).alias("given_to")), "prefixes")

    # Every leaf's nodes are the end of its path: they are as many as the conversation has turns at most.
    own = nodes.groupBy("given_to").agg(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saving"))).alias("own"))
    saved = _subtree_sums(marked.filter("leaf").join(own, F.col("first").eqNullSafe(F.col("given_to"))))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(
        children.withColumnRenamed("parent", "key"), "key", "left").join(saved, "key").select(
        "key", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", F.col("saved").alias("saved_tokens"))


def ended_conversations(paths: DataFrame) -> DataFrame:
    """``key, conv_id``: the conversations that end at a prefix."""
    return paths.select(F.element_at("keys", -1).alias("key"), "conv_id")


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``key, digest``: SHA-256 of each key's ids, ascending and separated by commas.

    A digest needs its ids in order, so a key's ids pass through one task; they come in blocks of text and none is
    held longer than it takes to add it.
    """
    blocks = ends.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches):
        key = whole = None
        for batch in batches:
            out = []
            for k, ids in zip(batch["key"], batch["ids"]):
                if whole is not None and k == key:
                    whole.update(b",")
                else:
                    if whole is not None:
                        out.append((key, whole.hexdigest()))
                    key, whole = k, hashlib.sha256()
                whole.update(ids.encode())
            yield pd.DataFrame(out, columns=["key", "digest"])
        if whole is not None:
            yield pd.DataFrame([(key, whole.hexdigest())], columns=["key", "digest"])

    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInPandas(
        digest, "key binary, digest string")


def trie_report(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turns`` with role and text) without its keys, and per node the
    SHA-256 of the ids that end there."""
    paths = stage(conversation_paths(conversations), "conversation-paths")
    ends = stage(id_list_digests(ended_conversations(paths)), "ended-conversations")
    return prefix_trie(paths).join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("key", "digest")
