from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise
from operator import itemgetter

from starsieve.schema import UNIFIED_COLUMNS
from tests.brute_force import catalogs
from tests.brute_force.basics import (
    filter_finite,
    group_rows_by,
    median,
    number,
    select_fields,
)
from tests.helpers import table

DELIMITERS = {",": "comma", "\t": "tab", ";": "semicolon", "|": "bar"}


def split_line(line, delimiter):
    """Parse a line into fields character by character. Return None if its quoting is malformed."""
    fields, text, state = [], "", "start"
    for char in line:
        if state == "quoted":
            text, state = (text, "closed") if char == '"' else (text + char, state)
        elif char == '"' and state != "plain":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif char == "#":
            break
        elif char == delimiter:
            fields.append(text or None)
            text, state = "", "start"
        elif state == "closed":
            return None
        else:
            text, state = text + char, "plain"
    return None if state == "quoted" else [*fields, text or None]


@dataclass
class Download:
    about: dict
    skipped: int
    header_line: int | None = None
    delimiter: str | None = None
    names: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)

    @property
    def good(self):
        return [
            dict(zip(self.names, record["fields"], strict=True))
            | select_fields(record, "line_no")
            for record in self.records
            if record["fields"] is not None
        ]


def _parse_record(line, delimiter, width):
    fields = split_line(line["line"], delimiter)
    if fields is None or len(fields) > width:
        status = "broken_quote" if fields is None else "too_many_fields"
        fields = None
    else:
        status = "short" if len(fields) < width else "ok"
        fields += [None] * (width - len(fields))
    return select_fields(line, "file_id", "line_no") | {
        "verdict": status,
        "fields": fields,
    }


@cache
def downloads(folder):
    """Parse all export files and return them oldest first."""
    lines = sorted(
        table(folder, "export_lines"),
        key=itemgetter("exported_at", "file_id", "line_no"),
    )
    files = []
    for metadata, file_lines in group_rows_by(
        lines, "file_id", "mission", "exported_at"
    ):
        content_lines = [
            line for line in file_lines if line["line"].partition("#")[0].strip(" ")
        ]
        file = Download(metadata, len(file_lines) - len(content_lines))
        if content_lines:
            header = content_lines[0]["line"]
            file.header_line, file.delimiter = content_lines[0]["line_no"], max(
                DELIMITERS, key=header.count
            )
            file.names = split_line(header, file.delimiter)
            file.records = [
                _parse_record(line, file.delimiter, len(file.names))
                for line in content_lines[1:]
            ]
        files.append(file)
    return files


@cache
def offers_by_object(folder):
    versions = []
    for file in downloads(folder):
        mapped = catalogs.map_rows(folder, file.about["mission"], file.names, file.good)
        labelled = [
            row | file.about | select_fields(raw, "line_no")
            for raw, row in zip(file.good, mapped, strict=True)
            if row["label"] is not None
        ]
        versions += [rows[0] for _, rows in group_rows_by(labelled, "object_id")]
    return group_rows_by(versions, "mission", "object_id")


def read_export_records(folder):
    return [record for file in downloads(folder) for record in file.records]


def unify_export_files(folder):
    for _, versions in offers_by_object(folder):
        yield select_fields(versions[0], *UNIFIED_COLUMNS, "file_id", "line_no")


def merge_export_updates(folder):
    rows_by_key = {
        (row["mission"], row["object_id"]): row
        | {"file_id": None, "change_kind": "kept"}
        for row in catalogs.unify_catalogs(folder)
    }
    for key, versions in offers_by_object(folder):
        change = {
            "change_kind": (
                "updated" if tuple(key.values()) in rows_by_key else "inserted"
            )
        }
        rows_by_key[tuple(key.values())] = (
            select_fields(versions[-1], *UNIFIED_COLUMNS, "file_id") | change
        )
    return rows_by_key.values()


def stream_export_upserts(folder):
    columns = (
        "label",
        "period_d",
        "depth_ppm",
        "prad_re",
        "epoch_bjd",
        "file_id",
        "exported_at",
    )
    for key, versions in offers_by_object(folder):
        yield key | select_fields(versions[-1], *columns) | {"n_files": len(versions)}


def export_label_changes(folder):
    for key, versions in offers_by_object(folder):
        label_changes = [
            (old, new)
            for old, new in pairwise(versions)
            if old["label"] != new["label"]
        ]
        for change_no, (old, new) in enumerate(
            label_changes if key["object_id"] != "nan" else [], 1
        ):
            change = dict(
                new_label=new["label"],
                previous_file_id=old["file_id"],
                change_no=change_no,
            )
            yield key | select_fields(new, "file_id", "exported_at") | change


def export_file_layouts(folder):
    columns_by_mission = {}
    for file in downloads(folder):
        columns = set(file.names)
        prev_columns = columns_by_mission.get(file.about["mission"])
        yield select_fields(file.about, "file_id", "mission") | {
            "header_line": file.header_line,
            "delimiter": DELIMITERS.get(file.delimiter),
            "n_columns": len(columns) or None,
            "skipped_lines": file.skipped,
            "good_rows": len(file.good),
            "malformed_lines": len(file.records) - len(file.good),
            "added_columns": (
                len(columns - prev_columns) if columns and prev_columns else None
            ),
            "removed_columns": (
                len(prev_columns - columns) if columns and prev_columns else None
            ),
        }
        columns_by_mission[file.about["mission"]] = columns or prev_columns


def export_column_roles(folder):
    for file in downloads(folder):
        sources, rows = (
            catalogs.present(folder, file.about["mission"], file.names),
            file.good,
        )
        for name in file.names:
            targets = sorted(
                target for target, names in sources.items() if names[:1] == [name]
            )
            roles = {
                "label": name in sources["label"],
                "used": targets,
                "alias": any(name in names for names in sources.values()),
            }
            role = next((role for role, applies in roles.items() if applies), "dropped")
            yield {
                "file_id": file.about["file_id"],
                "column_name": name,
                "role": role,
                "targets": ", ".join(targets) if role == "used" else None,
                "category": catalogs.category(name) if role == "dropped" else None,
                "leak_risk": catalogs.is_label_like_column(name),
                "filled_cells": sum(row[name] is not None for row in rows),
            }


def iter_depths_by_file(folder):
    for file in downloads(folder):
        for source in catalogs.present(folder, file.about["mission"], file.names)[
            "depth_ppm"
        ][:1]:
            yield file.about["file_id"], source, filter_finite(
                number(row[source]) for row in file.good
            )


def export_depth_units(folder):
    for file_id, source, depths in iter_depths_by_file(folder):
        unit, factor = catalogs.infer_depth_unit(depths)
        yield {
            "file_id": file_id,
            "source_column": source,
            "n_finite": len(depths),
            "max_depth": max(depths, default=None),
            "median_depth": median(depths),
            "unit": unit,
            "factor": factor,
        }
