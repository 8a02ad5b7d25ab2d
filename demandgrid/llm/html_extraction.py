"""Extract the main text of web pages using per-host wrapper induction.

Pages from the same host are assumed to share a template. The host's most common tree shape is its pivot. Every page
is aligned to the pivot by simple tree matching, which assigns each text block a *slot* that is comparable across pages.
Per-host frequencies then separate template from content: text that appears in the same slot on nearly every page is
template, and the innermost container holding most of the remaining, variable text is the content.

Ads, menus and comments can also vary between pages, so anything the markup identifies as boilerplate is removed first.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from demandgrid.llm.corpus import text_or_empty
from demandgrid.llm.dom import (
    MAIN_CONTENT_TAGS,
    PROSE_TAGS,
    Element,
    TreeShape,
    match_trees,
    parse_html,
    build_tree_shape,
)
from demandgrid.operators.joins import join_salted, join_skewed
from demandgrid.sources.scratch import materialize

_OUTLINE_SCHEMA = "struct<story:bigint,shape:string,blocks:array<struct<node:int,text_hash:bigint,weight:bigint>>>"
_SLOTS_SCHEMA = "array<struct<slot:string,containers:array<string>>>"
_EMPTY_PAGE_SHAPE = '["body", "", []]'
_MIN_PAGES_PER_TASK = 200

# Weight multiplier for text inside <article> or <main> when selecting the content container.
_MAIN_CONTENT_WEIGHT = 4


class WrapperSettings(NamedTuple):
    """Thresholds for wrapper induction.

    Text is template if it appears in at least ``template_share`` of a host's stories and in at least ``min_stories``.
    Pages with the same title and headline count as one story, so duplicates are not mistaken for template.
    A serialized shape longer than ``max_pivot_chars`` is still aligned but is never chosen as the pivot.
    """

    template_share: float = 0.8
    min_stories: int = 3
    max_pivot_chars: int = 20_000


def extract_main_text(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the ``html`` of each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` also produces a newline. Null or textless HTML yields an empty string. A page whose URL is null or has no
    host gets no wrapper. Its content is detected from its own text, as for a page missing its host's content container.
    """
    return apply_wrappers(pages, materialize(induce_wrappers(pages, settings)))


def induce_wrappers(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return each ``host`` with its ``wrapper``, a JSON string that can be stored and applied to later crawls."""
    parsed_df = pages.select(
        _extract_host(),
        _make_rowwise_udf(_extract_outline, _OUTLINE_SCHEMA)(
            text_or_empty("html")
        ).alias("outline"),
    )
    by_story = parsed_df.where(F.col("host") != "").groupBy("host", "outline.story")
    outlines_df = materialize(
        by_story.agg(F.max("outline").alias("outline")).select("host", "outline.*")
    )

    shape_counts_df = outlines_df.groupBy("host", "shape").count()
    pivot_candidate = F.when(
        F.length("shape") <= settings.max_pivot_chars,
        F.struct("count", F.length("shape"), "shape"),
    )
    pivot = F.coalesce(F.max(pivot_candidate)["shape"], F.lit(_EMPTY_PAGE_SHAPE)).alias(
        "pivot"
    )
    hosts_df = materialize(
        shape_counts_df.groupBy("host").agg(pivot, F.sum("count").alias("all_stories"))
    )

    # There are few distinct shapes, so align once per shape rather than once per page.
    slots = _make_rowwise_udf(_slots, _SLOTS_SCHEMA)("shape", "pivot").alias("slots")
    aligned_df = join_skewed(shape_counts_df, hosts_df, ["host"]).select(
        "host", "shape", "all_stories", slots
    )
    blocks_df = join_skewed(outlines_df, aligned_df, ["host", "shape"]).select(
        "*", F.inline("blocks")
    )
    template_threshold = F.greatest(
        F.lit(settings.min_stories), F.col("all_stories") * settings.template_share
    )
    slot_stats_df = materialize(
        blocks_df.groupBy(
            "host", "all_stories", F.get("slots", "node").alias("place"), "text_hash"
        )
        .agg(
            F.count_distinct("story").alias("stories"), F.max("weight").alias("weight")
        )
        .select(
            "host",
            "place.*",
            "text_hash",
            "weight",
            (F.col("stories") >= template_threshold).alias("is_constant"),
        )
        .groupBy("host", "slot", "containers")
        .agg(
            F.collect_set(
                F.when(F.col("is_constant"), F.struct("slot", "text_hash"))
            ).alias("constants"),
            F.sum(F.when(~F.col("is_constant"), F.col("weight"))).alias("varying"),
        )
    )
    templates = slot_stats_df.where(F.size("constants") > 0).groupBy("host")
    templates = templates.agg(F.flatten(F.collect_list("constants")).alias("template"))
    wrappers_df = hosts_df.join(templates, "host", "left").join(
        _find_content_slots(slot_stats_df), "host", "left"
    )
    return wrappers_df.select(
        "host", F.to_json(F.struct("pivot", "content", "template")).alias("wrapper")
    )


def apply_wrappers(
    pages: DataFrame, wrappers: DataFrame, max_broadcast_bytes: int = 16 * 2**20
) -> DataFrame:
    """Like :func:`extract_main_text`, but with previously induced wrappers.

    Uses a broadcast join if the wrappers fit in ``max_broadcast_bytes``, and a salted shuffle join otherwise.
    """
    page_hash = F.xxhash64("page_id", "url").alias("page")
    df = pages.select(
        "page_id",
        "url",
        text_or_empty("html").alias("html"),
        _extract_host(),
        page_hash,
    )
    if (
        wrappers.agg(
            F.zeroifnull(F.sum(F.octet_length(F.concat("host", "wrapper"))))
        ).first()[0]
        <= max_broadcast_bytes
    ):
        df = df.join(F.broadcast(wrappers), "host", "left")
    else:
        df = join_salted(
            df, wrappers, ["host"], F.lit(True), "page", "left", _MIN_PAGES_PER_TASK
        )

    def extract_batch(html_batch: pa.Array, wrapper_batch: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(64)(_Wrapper)
        texts = (
            load_wrapper(wrapper.as_py()).extract(markup.as_py())
            for markup, wrapper in zip(html_batch, wrapper_batch)
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    return df.select(
        "page_id",
        "url",
        F.arrow_udf(extract_batch, "string")("html", "wrapper").alias("text"),
    )


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            text_or_empty("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    ).alias("host")


def _make_rowwise_udf(func: Callable, schema: str) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, schema)


def _find_content_slots(slot_stats_df: DataFrame) -> DataFrame:
    """Return each host's innermost container that holds over half of the variable text by weight."""
    by_container = slot_stats_df.select(
        "host", F.explode("containers").alias("container"), "varying"
    ).groupBy("host", "container")
    host_totals_df = slot_stats_df.groupBy("host").agg(F.sum("varying").alias("total"))
    weights_df = join_skewed(
        by_container.agg(F.sum("varying").alias("held")), host_totals_df, ["host"]
    )
    innermost = F.max_by("container", F.length("container")).alias("content")
    return (
        weights_df.where(2 * F.col("held") > F.col("total"))
        .groupBy("host")
        .agg(innermost)
    )


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _block_weight(element: Element, text: str) -> int:
    in_main_content = any(
        ancestor.tag in MAIN_CONTENT_TAGS for ancestor in element.lineage()
    )
    return len(text) * (_MAIN_CONTENT_WEIGHT if in_main_content else 1)


def _extract_outline(markup: str) -> tuple[int, str, list[tuple[int, int, int]]]:
    body, title = parse_html(markup)
    shape = build_tree_shape(body)
    blocks = list(body.blocks())
    headlines = [text for element, text in blocks if element.tag == "h1"]
    story_key_parts = [title, *headlines] if headlines else [text for _, text in blocks]
    hashed_blocks = [
        (element.slot, _hash_text(text), _block_weight(element, text))
        for element, text in blocks
    ]
    return _hash_text("\n".join(story_key_parts)), json.dumps(shape), hashed_blocks


def _slots(shape: str, pivot: str) -> list[tuple[str, list[str]]]:
    """Return ``(slot, container slots)`` for each node of a shape, in preorder.

    A slot is the path to the matching node in the pivot. Below the last matched node, the path continues by tag and
    name. The containers include the node itself if it is one.
    """

    def walk(
        node: TreeShape, mapping: dict, slot: str, containers: list[str]
    ) -> Iterator[tuple[str, list[str]]]:
        containers = containers if node[0] in PROSE_TAGS else [*containers, slot]
        yield slot, containers
        for i, child in enumerate(node[2]):
            path_segment, child_mapping = mapping.get(i, (f"{child[0]} {child[1]}", {}))
            yield from walk(child, child_mapping, f"{slot}/{path_segment}", containers)

    tree = json.loads(shape)
    return list(walk(tree, match_trees(tree, json.loads(pivot))[1], "", []))


class _Wrapper:
    def __init__(self, wrapper_json: str | None):
        spec = json.loads(wrapper_json or "{}")
        self.content = spec.get("content")
        self.template = {
            (entry["slot"], entry["text_hash"]) for entry in spec.get("template", [])
        }
        self.align = lru_cache(256)(
            lambda shape: _slots(
                json.dumps(shape), spec.get("pivot", _EMPTY_PAGE_SHAPE)
            )
        )

    def extract(self, markup: str) -> str:
        body, _ = parse_html(markup)
        slots = [slot for slot, _ in self.align(build_tree_shape(body))]
        variable_blocks = [
            block
            for block in body.blocks()
            if (slots[block[0].slot], _hash_text(block[1])) not in self.template
        ]
        if not variable_blocks:
            return ""

        weights: Counter[str] = Counter()
        for element, text in variable_blocks:
            containers = (
                slots[ancestor.slot]
                for ancestor in element.lineage()
                if ancestor.tag not in PROSE_TAGS
            )
            weights.update(dict.fromkeys(containers, _block_weight(element, text)))
        content_slot = (
            self.content
            if self.content in weights
            else max((s for s in weights if 2 * weights[s] > weights[""]), key=len)
        )
        content_roots = {
            ancestor
            for element, _ in variable_blocks
            for ancestor in element.lineage()
            if slots[ancestor.slot] == content_slot
        }
        region = _expand_to_article(
            content_roots, [element for element, _ in variable_blocks]
        )
        return "\n".join(
            text
            for element, text in variable_blocks
            if not region.isdisjoint(element.lineage())
        )


def _expand_to_article(
    content_roots: set[Element], elements: list[Element]
) -> set[Element]:
    """Expand the content containers to their enclosing article and include its headline.

    The article is the nearest enclosing ``<article>`` or, failing that, any enclosing element below the body that
    directly contains prose.
    """
    prose_parents = {
        ancestor.parent
        for element in elements
        for ancestor in element.lineage()
        if ancestor.tag in PROSE_TAGS
    }
    region = set(content_roots)
    for root in content_roots:
        ancestors = root.lineage()[:-1]
        articles = [ancestor for ancestor in ancestors if ancestor.tag == "article"]
        region.update(articles[:1] or prose_parents.intersection(ancestors))

    headlines = [element for element in elements if element.tag == "h1"]
    if all(region.isdisjoint(headline.lineage()) for headline in headlines):
        region.update(headlines[-1:])
    return region
