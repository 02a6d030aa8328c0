"""Brute-force reference implementations for validating Spark jobs whose logic cannot be expressed in plain SQL."""

from __future__ import annotations

import csv
import io
import math
import re

import numpy as np

from waymark.sources.listings import NULL_TOKENS


def is_valid_position(latitude, longitude):
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def distance_matrix(left, right):
    """The matrix of haversine metres between two lists of (latitude, longitude)."""
    a = np.array(left).reshape(-1, 1, 2)
    b = np.array(right).reshape(1, -1, 2)
    haversines = np.sin(np.radians(b - a) / 2) ** 2
    h = (
        haversines[..., 0]
        + np.cos(np.radians(a[..., 0]))
        * np.cos(np.radians(b[..., 0]))
        * haversines[..., 1]
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def find_neighbours(positions, radius):
    """Given a mapping of id to position, map each id to the other ids within `radius` metres."""
    ids = np.array(list(positions))
    coords = np.array(list(positions.values()))
    return {
        point_id: set(ids[distance_matrix(position, coords)[0] <= radius].tolist())
        - {point_id}
        for point_id, position in positions.items()
    }


def components(adjacency):
    """Given an adjacency list, map each node to the smallest node in its connected component."""
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(adjacency[node])
    return labels


def dbscan(points, radius, min_neighbours):
    """(id, role, cluster) for points of (id, latitude, longitude)."""
    neighbours = find_neighbours(
        {point[0]: point[1:] for point in points if is_valid_position(*point[1:])},
        radius,
    )
    core_ids = {
        point_id
        for point_id in neighbours
        if len(neighbours[point_id]) >= min_neighbours
    }
    core_labels = components(
        {point_id: neighbours[point_id] & core_ids for point_id in core_ids}
    )
    non_core_labels = {
        point_id: min(
            (core_labels[other_id] for other_id in neighbours[point_id] & core_ids),
            default=None,
        )
        for point_id in neighbours.keys() - core_ids
    }
    return [(point_id, "core", core_labels[point_id]) for point_id in core_ids] + [
        (point_id, "noise" if label is None else "border", label)
        for point_id, label in non_core_labels.items()
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def cluster_by_name(points, radius, max_edits):
    """Each id's cluster, for points of (id, latitude, longitude, name)."""
    names = {point[0]: point[3] for point in points}
    neighbours = find_neighbours(
        {point[0]: point[1:3] for point in points if is_valid_position(*point[1:3])},
        radius,
    )
    return components(
        {
            point_id: {
                other_id
                for other_id in neighbours[point_id]
                if edit_distance(names[point_id], names[other_id]) <= max_edits
            }
            for point_id in neighbours
        }
    )


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def top_similarities(rows, k, threshold):
    """Given (id, group, items) rows, return each id's top `k` in-group Jaccard scores at or above `threshold`."""
    groups = {}
    for row_id, group, items in rows:
        if items:
            groups.setdefault(group, {})[row_id] = items
    top_scores = {}
    for members in groups.values():
        for row_id, items in members.items():
            scores = [
                jaccard(items, members[other_id])
                for other_id in members
                if other_id != row_id
            ]
            top_scores[row_id] = sorted(
                (score for score in scores if score >= threshold), reverse=True
            )[:k]
    return top_scores


def _cast_value(text, dtype):
    if text is None or text in NULL_TOKENS:
        return None
    if dtype == "string":
        return text
    value = (int if dtype == "bigint" else float)(text)
    in_range = -(2**63) <= value < 2**63 if dtype == "bigint" else math.isfinite(value)
    if not in_range or re.search(r"[^0-9eE+\-. ]", text):
        raise ValueError(text)
    return value


def read_exports(files, export):
    """Parse CSV exports and return the accepted records as dicts, in order, plus the rejected record and file counts."""
    accepted = []
    records_rejected = 0
    files_rejected = 0
    for file in sorted(
        (file for file in files if file["feed"] == export.feed),
        key=lambda file: file["file_name"],
    ):
        # Append a sentinel line to detect an unclosed quote, which would absorb it into the quoted field.
        text = (
            file["content"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            + "\nlast line"
        )
        *rows, last_row = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ]
        header = rows[0] if rows else []
        if last_row != ["last line"] or len(set(header) & set(export.columns)) < len(
            header
        ):
            files_rejected += 1
            continue
        for row in rows[1:]:
            raw_values = dict(zip(header, row))
            try:
                record = {
                    target: _cast_value(raw_values.get(source), export.schema[target])
                    for source, target in export.columns.items()
                }
            except ValueError:
                record = None
            if record is None or len(row) > len(header):
                records_rejected += 1
            else:
                accepted.append({"file_name": file["file_name"], **record})
    return accepted, records_rejected, files_rejected


def build_snapshot(files, export, run_time):
    """Return the expected bronze rows after a full reload."""
    records, _, _ = read_exports(files, export)
    return [
        {**record, "id": row_id, "ingested_at": run_time}
        for row_id, record in enumerate(records, 1)
    ]
