"""Split XML files of any size into the elements with a given tag, using multiple tasks per file.

Spark splits the text at every occurrence of the start tag's prefix. Tasks then undo the false splits: those at a
longer tag name, and those inside a comment, CDATA section or processing instruction. The text is never repaired, so
a truncated element stays truncated for the parser to reject.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.sql import literal
from mapstrata.functions.text import matches

# Delimiters of sections in which markup is ignored. The parser state is the pending closing delimiter, or "" if none.
_CLOSING_DELIMITERS = {"<![CDATA[": "]]>", "<!--": "-->", "<?": "?>"}
_PARSER_STATES = ("", *_CLOSING_DELIMITERS.values())
_OPENING_DELIMITER_RE = re.compile("|".join(map(re.escape, _CLOSING_DELIMITERS)))
_IGNORED_SECTION_PATTERN = "|".join(
    f"{re.escape(opener)}(?s:.*?){re.escape(closer)}"
    for opener, closer in _CLOSING_DELIMITERS.items()
)

_FRAGMENTS_PER_BATCH = 1024
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "_block": pa.int64(),
        "_place": pa.int64(),
        "body": pa.string(),
        "exits": pa.list_(pa.string()),
    }
)


def read_xml_records(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """Read each `tag` element into `body`, including malformed ones. Wrapper elements with the same tag are skipped."""
    chunks = spark.read.text(path, lineSep=f"<{tag}", recursiveFileLookup=True)
    chunks = chunks.select("_metadata.file_path", "_metadata.file_block_start", "value")

    def read_fragments(states: Mapping[tuple[str, int], str]) -> DataFrame:
        return materialize(
            chunks.mapInArrow(
                partial(_iter_fragment_batches, tag=tag, states=states),
                from_arrow_schema(_FRAGMENT_SCHEMA),
            )
        )

    fragments = read_fragments({})
    if states := _resolve_block_start_states(fragments):
        fragments = read_fragments(states)

    # Only a block's first and last fragments can belong to an element that spans multiple blocks.
    is_at_boundary = "_place = 0 OR exits IS NOT NULL"
    start_block = "max(IF(_place > 0, _block, NULL)) OVER (PARTITION BY file_name ORDER BY _block, _place)"
    boundary_fragments = with_columns(
        fragments.where(is_at_boundary), begun_in=start_block
    ).where("begun_in IS NOT NULL")
    merge_aggs = aliased_columns(
        _place="max(_place)",
        body="array_join(sort_array(collect_list(struct(_block, body))).body, '')",
    )
    reassembled = (
        boundary_fragments.groupBy("file_name", "begun_in")
        .agg(*merge_aggs)
        .withColumnRenamed("begun_in", "_block")
    )
    elements = (
        fragments.where(f"NOT ({is_at_boundary})")
        .drop("exits")
        .unionByName(reassembled)
    )

    end_tag = rf"/{re.escape(tag)}\s*+>"
    element_pattern = literal(
        rf"\A(?:<[^<>]*/>|(?:[^<]++|{_IGNORED_SECTION_PATTERN}|<(?!{end_tag}))*+<{end_tag})"
    )
    is_wrapper = matches("body", rf"<[^<>]*+(?<!/)>(?:\s|{_IGNORED_SECTION_PATTERN})*+")
    records = elements.where(f"NOT {is_wrapper}")
    return with_columns(
        records, body=f"coalesce(regexp_substr(body, {element_pattern}), body)"
    )


def _resolve_block_start_states(fragments: DataFrame) -> dict[tuple[str, int], str]:
    """Return non-empty start states by block. Collects one small row per block, similar to Spark's own split list."""
    blocks = (
        fragments.where("exits IS NOT NULL")
        .select("file_name", "_block", "exits")
        .collect()
    )
    start_states = {}
    for _, file_blocks in groupby(sorted(blocks), itemgetter(0)):
        state = ""
        for file_name, block, end_states in file_blocks:
            if state:
                start_states[file_name, block] = state
            state = end_states[_PARSER_STATES.index(state)]
    return start_states


def _iter_fragment_batches(
    batches: Iterator[pa.RecordBatch], tag: str, states: Mapping[tuple[str, int], str]
) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    fragments = (
        dict(zip(_FRAGMENT_SCHEMA.names, (*block, index, *fragment)))
        for block, block_chunks in groupby(chunks, itemgetter(0, 1))
        for index, fragment in enumerate(
            _split_block_at_start_tags(
                map(itemgetter(2), block_chunks),
                tag,
                states.get(block, ""),
                block[1] == 0,
            )
        )
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), _FRAGMENT_SCHEMA)
        for rows in batched(fragments, _FRAGMENTS_PER_BATCH)
    )


def _split_block_at_start_tags(
    chunks: Iterable[str], tag: str, start_state: str, is_first_block: bool
) -> Iterator[tuple[str, list[str] | None]]:
    """Yield a block's fragments: the text before its first start tag, then the text from each start tag to the next.

    The last fragment also includes the block's end state for each possible start state.
    """
    buffer, end_states, state_index = (
        [],
        list(_PARSER_STATES),
        _PARSER_STATES.index(start_state),
    )
    for chunk_index, chunk in enumerate(chunks):
        if chunk_index or not is_first_block:
            if not end_states[state_index] and chunk[:1] in " \t\r\n/>":
                yield "".join(buffer), None
                buffer = []
            buffer.append(f"<{tag}")
        buffer.append(chunk)
        end_states = [_advance_parser_state(chunk, state) for state in end_states]
    yield "".join(buffer), end_states


def _advance_parser_state(text: str, state: str) -> str:
    offset = 0
    while (close_offset := text.find(state, offset)) >= 0:
        if not (
            open_match := _OPENING_DELIMITER_RE.search(text, close_offset + len(state))
        ):
            return ""
        state = _CLOSING_DELIMITERS[open_match[0]]
        offset = open_match.end()
    return state
