"""Main text of web pages.

Pages of one host are compared: pages whose paths are neighbours share menus, headers and
notices but not their articles. The lines of each page are aligned with those of its neighbour
by their longest common subsequence, and the shared lines go. Articles may quote each other, so
what a page's markup surely puts in its article stays even if it is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import Scratch, corpus_table, staged
from scrubline.llm.html_lines import ARTICLE, unsure_lines
from scrubline.llm.line_alignment import common_lines
from scrubline.operators.position import dense_position

# Pages that share more of their characters than this are copies of one text, not two pages
# of one layout.
COPY_SHARE = 0.8
# Parts into which the pages with equal lines are dealt when their result is joined back.
COPY_PARTS = 32

# Host and path of a web address.
URL_PARTS = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"

_LINES = "page_id long, url string, place int, lines array<string>, unsure array<int>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            places, lines, unsure = zip(*(unsure_lines(page or "") for page in part.column(2).to_pylist()))
            yield pa.record_batch(
                [part.column(0), part.column(1), pa.array(places, pa.int32()), pa.array(lines, pa.list_(pa.string())),
                 pa.array(unsure, pa.list_(pa.int32()))], names=["page_id", "url", "place", "lines", "unsure"])


def _same_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of the unsure lines that a page shares with its nearest neighbour, if any."""
    for batch in batches:
        layouts, gone = [], []
        for page in batch.to_pylist():
            near = [(page[f"{side}_path"], page[f"{side}_lines"]) for side in ("before", "after") if page[f"{side}_lines"] is not None]
            near.sort(key=lambda other: -_same_start(page["path"], other[0]))
            for _, lines in near:
                shared = set(common_lines(page["lines"], lines))
                if sum(page["sizes"][i] for i in shared) <= COPY_SHARE * sum(page["sizes"]):
                    if shared := shared.intersection(page["unsure"]):
                        layouts.append(page["layout"])
                        gone.append(sorted(shared))
                    break
        yield pa.record_batch([pa.array(layouts, pa.binary()), pa.array(gone, pa.list_(pa.int32()))], names=["layout", "gone"])


def _neighbours(placed: DataFrame, side: str, step: int) -> DataFrame:
    """The pages as neighbours of those ``step`` places further on."""
    return placed.select("host", (F.col("pos") + step).alias("pos"), F.col("path").alias(f"{side}_path"), F.col("lines").alias(f"{side}_lines"))


def without_shared_lines(pages: DataFrame) -> DataFrame:
    """Delete the lines that pages share with the page of the nearest path on their host.

    ``pages`` has the columns ``page_id``, ``url``, ``place``, ``lines`` and ``unsure``, the
    positions of lines that may go; others are kept. Pages that declare an article are compared
    with each other, and so are those that don't. Pages of a host with equal lines are compared
    once. A neighbour that shares over 80 % of the characters is a copy of the page; then the
    neighbour on the other side counts. Pages without a url, alone on their host, or between
    copies only, keep all lines.
    """
    host = F.lower(F.regexp_extract("url", URL_PARTS, 1))
    named = pages.withColumns({"host": F.when(host != "", F.concat(F.when(F.col("place") == ARTICLE, "article ").otherwise(""), host)),
                               "path": F.regexp_extract("url", URL_PARTS, 2)})
    named = named.withColumn("layout", F.unhex(F.md5(F.to_json(F.struct("host", "lines", "unsure")))))
    named = named.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(COPY_PARTS)))
    # The lines themselves stay where they are; their hashes are compared.
    light = named.where("host is not null").select("layout", "host", "path", "url", "unsure", F.expr("transform(lines, x -> xxhash64(x))").alias("lines"),
                                                   F.expr("transform(lines, x -> char_length(x))").alias("sizes"))
    one = light.groupBy("layout").agg(F.min_by(F.struct("host", "path", "lines", "sizes", "unsure"), F.struct("path", "url")).alias("page"))
    one = Scratch(one.select("layout", "page.*"), "layouts")
    order = dense_position(one.rows, "layout", [F.col(c).asc() for c in ("host", "path", "layout")], ["host", "path"])
    placed = Scratch(one.rows.join(order, "layout"), "placed-layouts")
    one.drop()
    near = placed.rows.join(_neighbours(placed.rows, "before", 1), ["host", "pos"], "left").join(_neighbours(placed.rows, "after", -1), ["host", "pos"], "left")
    gone = staged(near.drop("host", "pos").mapInArrow(_shared_lines, "layout binary, gone array<int>"), "shared-lines")
    placed.drop()
    gone = gone.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long"))))
    joined = named.join(gone, ["layout", "part"], "left")
    kept = F.expr("if(gone is null, lines, filter(lines, (x, i) -> not array_contains(gone, i)))")
    return joined.withColumn("lines", kept).select(*pages.columns)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the article of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The lines of the ``article`` element, else of ``main``, else of the whole page are compared
    with those of neighbouring pages, and shared ones go. Only paragraphs, headings and the like
    in an ``article`` stay in any case. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments are also left out by element and by class, id or role. A line is
    the text of a block with character references decoded and white space reduced to single
    spaces; lines are joined by line feeds. Null and empty pages give an empty text; repeated
    rows are each returned.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    parsed = without_shared_lines(staged(rows.mapInArrow(_parse, _LINES), "page-lines"))
    text = F.array_join("lines", "\n")
    return parsed.select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(corpus_table(spark, data_dir, "pages"))
