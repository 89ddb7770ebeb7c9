"""Decode a vector tile with one layer of polygons and integer attributes."""

from collections import defaultdict
from itertools import batched, islice


def _read_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def _parse_message(content):
    stream, fields = iter(content), defaultdict(list)
    for tag in _read_varints(stream):
        value = next(_read_varints(stream))
        fields[tag >> 3].append(bytes(islice(stream, value)) if tag & 7 == 2 else value)
    return fields


def _rings(encoded_geometry):
    varints, cursor, rings = _read_varints(encoded_geometry), (0, 0), []
    for command in varints:
        if command & 7 == 1:
            rings.append([])
        for _ in range(0 if command & 7 == 7 else command >> 3):
            cursor = tuple(
                coord + (delta >> 1 ^ -(delta & 1))
                for coord, delta in zip(cursor, varints)
            )
            rings[-1].append(cursor)
    return rings


def read_tile(content):
    """Return the layer name and a list of (id, attributes, rings) tuples, one per feature."""
    (layer,) = map(_parse_message, _parse_message(content)[3])
    assert (layer[15], layer[5]) == ([2], [4096])
    keys = [key.decode() for key in layer[3]]
    values = [_parse_message(value)[4][0] for value in layer[4]]
    features = []
    for feature in map(_parse_message, layer[2]):
        attributes = {
            keys[key_idx]: values[value_idx]
            for key_idx, value_idx in batched(_read_varints(b"".join(feature[2])), 2)
        }
        features.append((feature[1][0], attributes, _rings(feature[4][0])))
    return layer[1][0].decode(), features
