"""Extract visible text from HTML pages, preserving layout, in a single pass with no shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.html_layout import render_text
from shoptrail.llm.html_tree import Element, parse_html
from shoptrail.llm.words import as_bytes, configure_arrow_batch_size, split_batches


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract ``title`` and ``text`` from each row's ``html``, keeping ``page_id`` and ``url``.

    The text includes all visible or expandable content, including menus and footers. Paragraphs
    are separated by a blank line, list items get markers and indentation, and table cells are
    aligned. Scripts, comments and content that is definitely hidden by an attribute or the page's
    own styles are excluded; external style sheets are not fetched. Malformed markup is repaired
    as it would be in a browser.

    Null or empty HTML produces empty text, and a missing title is null. Long pages are not
    truncated, null and duplicate IDs are passed through, and other columns are ignored.
    """
    configure_arrow_batch_size(pages.sparkSession)
    html_df = pages.selectExpr(
        "cast(page_id AS long)", "cast(url AS string)", "html AS text"
    )
    return html_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, title string, text string"
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        titles, texts = [], []
        for html in as_bytes(batch["text"]):
            root = parse_html(html.decode(errors="replace"))
            titles.append(_extract_title(root))
            texts.append(render_text(root))
        with_title = batch.drop_columns("text").append_column(
            "title", pa.array(titles, pa.string())
        )
        yield with_title.append_column("text", pa.array(texts, pa.string()))


def _extract_title(root: Element) -> str | None:
    title = next(root.find_all("title", outside={"svg", "template"}), None)
    return title and " ".join("".join(title.children).split())
