"""The main text of web pages, by containers that the pages of a host agree on.

Each page scores its containers and names the one that holds most of its text.
Short articles name the wrong one at times: an advert can outweigh them. But
pages of a host share their templates, so the path of tags and classes that most
of them name is the right one for nearly all. Spark counts the votes, and each
page is then read again by its host's winning paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm.frames import table
from orderpay.llm.host_reputation import host_of
from orderpay.llm.markup import Container, blocks_of
from orderpay.session import materialize

# A container inside another one is the better choice if it holds this share of its text.
MOST = 0.7
# A path wins with this share of its host's votes, so a host has ten winning paths at most.
SHARE = 0.1


def best_container(containers: Sequence[Container]) -> int:
    """The innermost container with most of the page's text, links left aside.

    An article element is never narrowed down, nor is a container with a title
    of its own.
    """
    heaviest: dict[int, int] = {}
    for i, c in enumerate(containers[1:], 1):
        if c.weight > (containers[heaviest[c.inside]].weight if c.inside in heaviest else 0):
            heaviest[c.inside] = i
    best = 0
    while best in heaviest and containers[heaviest[best]].weight >= MOST * containers[best].weight:
        if containers[best].title or containers[best].label.split(".")[0] == "article":
            break
        best = heaviest[best]
    return best


def path_of(containers: Sequence[Container], at: int) -> str:
    labels = []
    while at > 0:
        labels.append(containers[at].label)
        at = containers[at].inside
    return " ".join(reversed(labels))


def places_of(containers: Sequence[Container], paths: Sequence[str]) -> dict[int, list[int]]:
    """The containers that have one of the paths, by the path's place in the list."""
    tree: dict = {}
    for i, path in enumerate(paths):
        node = tree
        for label in path.split():
            node = node.setdefault(label, {})
        node[None] = i
    nodes, found = [tree], defaultdict(list)
    for i, c in enumerate(containers):
        if i:
            nodes.append(nodes[c.inside].get(c.label, {}) if nodes[c.inside] else {})
        if None in nodes[i]:
            found[nodes[i][None]].append(i)
    return found


def chosen(containers: Sequence[Container], paths: Sequence[str]) -> list[int]:
    """The containers to read, by winning paths with the most votes first.

    A path inside the page's own choice comes before all others, as a host may
    have a template that lies within another one.
    """
    own = best_container(containers)
    last = own
    while last + 1 < len(containers) and containers[last + 1].inside >= own:
        last += 1  # containers inside follow right after their own
    found = places_of(containers, paths)
    within = [i for i in sorted(found) if own <= found[i][0] <= last]
    return found[(within or sorted(found))[0]] if found else [own]


def text_of(html: str, paths: Sequence[str] = ()) -> str:
    """The blocks of a page's main text, one a line."""
    blocks, containers = blocks_of(html)
    lines, end = [], 0
    for i in chosen(containers, paths):
        if containers[i].end > end:
            lines += blocks[max(containers[i].begin, end) : containers[i].end]
            end = containers[i].end
    return "\n".join(lines)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for html in batch["html"]:
            blocks, containers = blocks_of(html.as_py())
            paths.append(path_of(containers, best_container(containers)) if blocks else None)
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])


def host_paths(pages: DataFrame) -> DataFrame:
    """One row per host: host, and `paths` that win among its pages, the most votes first.

    `pages` needs url and html. Pages without any text don't vote, nor do pages
    whose URL names no host, as they may come from anywhere.
    """
    asked = pages.select(host_of(F.col("url")).alias("host"), "html").where("host <> '' AND html IS NOT NULL")
    votes = asked.mapInArrow(_votes, "host string, path string").where("path IS NOT NULL").groupBy("host", "path").count()
    votes = materialize(votes, "container-votes")
    totals = votes.groupBy("host").agg(F.sum("count").alias("total"))
    won = votes.join(totals, "host").where(F.col("count") >= SHARE * F.col("total"))
    ranked = F.sort_array(F.array_agg(F.struct((-F.col("count")).alias("votes"), "path")))
    return won.groupBy("host").agg(F.transform(ranked, lambda r: r["path"]).alias("paths"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_of(html.as_py() or "", paths.as_py() or ()) for html, paths in zip(batch["html"], batch["paths"])]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text.

    `pages` needs page_id, url and html. `text` holds the blocks of the article in
    page order, one a line, without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments. Character references are decoded
    and white space within a block is one space. A page without such text, or
    without html, has an empty one. Repeated rows vote and come back each time.
    """
    # Written first, so that Spark knows the size of this table and sends it to
    # the pages if it is small, instead of shuffling their html.
    paths = materialize(host_paths(pages), "host-paths").withColumnRenamed("host", "of_host")
    asked = pages.select(F.col("page_id").cast("long"), "url", "html").join(paths, host_of(F.col("url")) == F.col("of_host"), "left")
    return asked.select("page_id", "url", "html", "paths").mapInArrow(_read, "page_id long, url string, text string")


def page_texts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = page_texts(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
