"""Extract the main text of web pages by diffing each against the pages with the nearest URLs on the same host.

Pages in a site section use the same template, so lines they share in the same order are treated as template lines.
Each page is aligned with its neighbours by longest common subsequence and those lines are removed. The text of ads,
menus and comments varies between pages, so lines whose markup suggests boilerplate are aligned by tag path instead.

Only outlines, a few bytes per line, are sorted and compared. They are numbered in URL order and partitioned into short
overlapping runs, so a host of any size is distributed across the cluster and every page still sees all its neighbours.
"""

from collections import Counter
from collections.abc import Sequence
from math import inf
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcraft.llm.alignment import longest_common_subsequence
from tillcraft.llm.columns import unnest_columns, nest_columns
from tillcraft.llm.markup import HEADING_TAGS, Element, BoilerplateHint, Page
from tillcraft.llm.tables import interim_tables
from tillcraft.operators.joins import lookup
from tillcraft.operators.ordering import with_global_row_number
from tillcraft.sources.scratch import materialize

RUN_PAGES = 256

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_OUTLINE_TYPE = pa.struct(
    {
        "heading": pa.int64(),
        "headline": pa.int32(),
        "marked": pa.bool_(),
        "hashes": pa.list_(pa.int64()),
        **dict.fromkeys(("lengths", "paths"), pa.list_(pa.int32())),
        "hints": pa.list_(pa.int8()),
    }
)


def extract_main_text(pages: DataFrame, neighbours: int = 6) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, using its ``url``: one line per block, in document order.

    Character references are decoded and whitespace is collapsed. Each page is compared with up to ``neighbours`` pages
    on the same host: those whose paths share the longest prefix with its own, with ties broken by distance in path
    order. Duplicates of the page are not evidence of a template and are skipped. A line is dropped if at least half of
    the neighbours share it. Because articles may share a paragraph by chance, the headline and lines with the body's
    tag path are dropped only if all neighbours share them. For a page with a declared article, this also requires a
    full set of neighbours, none with the same heading.

    Elements whose tag or role identifies them as boilerplate are never read. Other lines shared by too few neighbours
    are dropped only on a strong hint: they are outside the page's ``main`` or headlined ``article``, inside an element
    clearly named as boilerplate, or are link-only lines on a page with no declared content. Lines are kept or dropped
    whole. ``shared_lines`` counts lines dropped by diffing, and ``marked_lines`` those then dropped on a strong hint.

    Null or empty HTML yields empty text. A page with a null URL, or the only page on its host, is cleaned using markup
    alone. Pages are never truncated. Duplicate rows are kept and get identical text, IDs are ignored, and empty input
    returns no rows. Other columns are preserved unless an output column has the same name.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    with interim_tables(pages.sparkSession) as store:
        outlines = pages.select(
            host.alias("host"),
            path.alias("path"),
            _parse_pages("outline", _OUTLINE_TYPE).alias("page"),
        )
        deduplicated = outlines.groupBy("host", "page.digest").agg(
            F.min("path").alias("path"), F.first("page.outline").alias("outline")
        )
        drop_masks = materialize(_find_template_lines(store(deduplicated), neighbours))

    # Re-parsing is cheaper than storing all the text until the outlines have been compared.
    line_type = pa.struct({"text": pa.string(), "marked": pa.bool_()})
    nested = nest_columns(
        pages.withColumn("html", _parse_pages("lines", pa.list_(line_type))),
        host=host,
        digest=F.col("html.digest"),
    )
    non_template_lines = F.filter(
        "row.html.lines", lambda _, at: ~F.coalesce(F.get("dropped", at), F.lit(False))
    )
    content_lines = F.filter(non_template_lines, lambda line: ~line["marked"])
    output_cols = {
        "text": F.array_join(content_lines["text"], "\n"),
        "shared_lines": F.size("row.html.lines") - F.size(non_template_lines),
        "marked_lines": F.size(non_template_lines) - F.size(content_lines),
    }
    return unnest_columns(
        lookup(nested, drop_masks, ["host", "digest"]), output_cols
    ).drop("html")


def _parse_pages(field: str, data_type: pa.DataType) -> Column:
    """Parse ``html`` into a struct of its ``digest`` and the given ``field`` from :func:`_extract_page_features`."""
    return_type = pa.struct({"digest": pa.binary(), field: data_type})

    @F.arrow_udf(from_arrow_type(return_type))
    def parse(pages: pa.Array) -> pa.Array:
        page_features = (
            _extract_page_features(Page(html.as_py() or "")) for html in pages
        )
        return pa.array(
            [(features["digest"], features[field]) for features in page_features],
            return_type,
        )

    return parse(F.col("html").cast("string"))


def _extract_page_features(page: Page) -> dict:
    lines = page.lines
    hints = _get_boilerplate_hints(page)
    unhinted_indices = [idx for idx, hint in enumerate(hints) if not hint]
    headline_idx = next(
        (
            idx
            for tag in ("h1", "h2")
            for idx in unhinted_indices
            if lines[idx].block.tag == tag
        ),
        None,
    )
    heading = page.title + ("" if headline_idx is None else lines[headline_idx].text)
    texts = [line.text.encode() for line in lines]
    path_ids = {}
    alignment_keys = [
        line.holder.path.to_bytes(5) if hint else text
        for line, hint, text in zip(lines, hints, texts)
    ]
    outline = {
        "heading": xxhash.xxh3_64_intdigest(heading.encode()) >> 1 if heading else None,
        "headline": headline_idx,
        "marked": any(lines[idx].block.article for idx in unhinted_indices),
        "hashes": [xxhash.xxh3_64_intdigest(key) >> 1 for key in alignment_keys],
        "lengths": [len(line.text) for line in lines],
        "paths": [
            path_ids.setdefault(line.block.path, len(path_ids)) for line in lines
        ],
        "hints": list(map(int, hints)),
    }
    flagged_lines = [
        (text, hint is BoilerplateHint.STRONG) for text, hint in zip(texts, hints)
    ]
    return {
        "digest": xxhash.xxh3_128_digest(repr(outline).encode()),
        "outline": outline,
        "lines": flagged_lines,
    }


def _get_boilerplate_hints(page: Page) -> list[BoilerplateHint]:
    """Return a boilerplate hint for each line, based on the names of its enclosing elements and its position.

    The page's primary articles are those with a headline. Link-only headlines are ignored unless there are no others.
    Any other articles next to or nested in the primary ones are treated as teasers or comments.
    """
    candidates = [
        line
        for line, name_hint in zip(page.lines, page.named)
        if name_hint is not BoilerplateHint.STRONG
    ]
    headlines = [
        line for line in candidates if line.block.tag == "h1" and line.block.article
    ]
    primary_articles = {
        line.block.article
        for line in [line for line in headlines if not line.all_links] or headlines
    }
    has_main = any(line.block.main for line in candidates)
    has_articles = any(line.block.article for line in candidates)

    def get_position_hint(block: Element, all_links: bool) -> BoilerplateHint:
        if block.article:
            return (
                BoilerplateHint.STRONG
                if primary_articles and block.article not in primary_articles
                else BoilerplateHint.NONE
            )
        if not block.main and (primary_articles or (has_main and block.tag != "h1")):
            return BoilerplateHint.STRONG
        if block.tag == "p" or block.tag in HEADING_TAGS:
            return BoilerplateHint.NONE
        if all_links:
            return BoilerplateHint.WEAK if block.main else BoilerplateHint.STRONG
        return BoilerplateHint(has_articles and not block.main)

    return [
        max(name_hint, get_position_hint(line.block, line.all_links))
        for line, name_hint in zip(page.lines, page.named)
    ]


def _find_template_lines(outlines: DataFrame, neighbours: int) -> DataFrame:
    """Return the ``host``, ``digest`` and per-line ``dropped`` mask of each page that has template lines."""
    ranked = with_global_row_number(
        outlines, ["host", "path", "digest"], "rank", start=0
    )
    first_run, last_run = (
        F.floor((F.col("rank") + sign * neighbours) / RUN_PAGES) for sign in (-1, 1)
    )
    runs = ranked.withColumn("run", F.explode(F.sequence(first_run, last_run)))
    runs = runs.withColumn("own", F.floor(F.col("rank") / RUN_PAGES) == F.col("run"))
    schema = pa.schema(
        {"host": pa.string(), "digest": pa.binary(), "dropped": pa.list_(pa.bool_())}
    )

    def diff_run(run: pa.Table) -> pa.Table:
        pages = run.sort_by("rank").to_pylist()
        for idx, page in enumerate(pages):
            if page["own"]:
                page["dropped"] = _build_drop_mask(
                    page["outline"],
                    _get_nearest_outlines(pages, idx, neighbours),
                    neighbours,
                )
        return pa.Table.from_pylist(
            [page for page in pages if any(page.get("dropped", ()))], schema
        )

    return runs.groupBy("run").applyInArrow(
        diff_run, "host string, digest binary, dropped array<boolean>"
    )


def _get_nearest_outlines(pages: Sequence[dict], at: int, radius: int) -> list[dict]:
    """Return the outlines of other same-host pages within ``radius`` of index ``at`` in path order, nearest first."""
    host, path = pages[at]["host"], pages[at]["path"]
    window = range(max(at - radius, 0), min(at + radius + 1, len(pages)))
    neighbour_indices = [
        idx for idx in window if idx != at and host and pages[idx]["host"] == host
    ]
    neighbour_indices.sort(
        key=lambda idx: (-len(commonprefix([path, pages[idx]["path"]])), abs(idx - at))
    )
    return [pages[idx]["outline"] for idx in neighbour_indices]


def _build_drop_mask(
    outline: dict, nearest_outlines: Sequence[dict], neighbours: int
) -> list[bool]:
    hints = outline["hints"]
    unhinted_lengths = [
        length * (not hint) for length, hint in zip(outline["lengths"], hints)
    ]
    match_counts, n_compared, n_same_heading = [0] * len(hints), 0, 0
    for other in nearest_outlines:
        shared_indices = longest_common_subsequence(outline["hashes"], other["hashes"])
        same_heading = (
            outline["heading"] is not None and outline["heading"] == other["heading"]
        )
        shared_length = sum(unhinted_lengths[idx] for idx in shared_indices)
        if shared_length == sum(unhinted_lengths) or (
            same_heading and 2 * shared_length > sum(unhinted_lengths)
        ):
            continue
        for idx in shared_indices:
            match_counts[idx] += 1
        n_compared += 1
        n_same_heading += same_heading
        if n_compared == neighbours:
            break

    content_length_by_path = Counter()
    for idx, (path, n_matches, hint) in enumerate(
        zip(outline["paths"], match_counts, hints)
    ):
        # Exclude an article's headline: it can be longer than a short body, but says nothing about the body's tag path.
        if hint != BoilerplateHint.STRONG and not (
            outline["marked"] and idx == outline["headline"]
        ):
            content_length_by_path[path] += outline["lengths"][idx] * (
                n_matches == 0 or hint == BoilerplateHint.WEAK
            )
    body_path = max(
        content_length_by_path, key=content_length_by_path.get, default=None
    )

    def get_drop_threshold(at: int) -> float:
        if hints[at] == BoilerplateHint.STRONG or not (
            outline["paths"][at] == body_path or at == outline["headline"]
        ):
            return n_compared / 2
        # Every page has a body, so matching a neighbour on the body's tag path is not evidence of boilerplate.
        return (
            inf
            if hints[at]
            else neighbours + n_same_heading if outline["marked"] else n_compared
        )

    return [
        n_matches > 0 and n_matches >= get_drop_threshold(idx)
        for idx, n_matches in enumerate(match_counts)
    ]
