from __future__ import annotations

import math
from collections import Counter
from functools import cache
from itertools import combinations
from operator import itemgetter

from starsieve.schema import FEATURES, MISSIONS, NUMERIC_TARGETS, UNIFIED_COLUMNS
from tests.brute_force.basics import (
    ASCII_WHITESPACE,
    filter_finite,
    group_rows_by,
    is_finite,
    median,
    number,
    select_fields,
    pearson,
)
from tests.helpers import table


def load_catalog(folder, mission):
    return sorted(table(folder, f"{mission.lower()}_catalog"), key=itemgetter("row_no"))


def get_catalog_columns(folder, mission):
    return [name for name in load_catalog(folder, mission)[0] if name != "row_no"]


def present(folder, mission, columns):
    """Map each target to its configured source columns found in ``columns``, in priority order."""
    sources = {target: [] for target in UNIFIED_COLUMNS}
    for row in sorted(table(folder, "column_map"), key=itemgetter("priority")):
        if row["mission"] == mission and row["source_column"] in columns:
            sources[row["target"]].append(row["source_column"])
    return sources


def infer_depth_unit(depths):
    if not depths:
        return None, 1.0
    if max(depths) <= 1 and median(depths) <= 0.2:
        return "fraction", 1e6
    return (
        ("percent", 1e4)
        if max(depths) <= 100 and median(depths) <= 10
        else ("ppm", 1.0)
    )


def map_rows(folder, mission, columns, rows):
    """Map the rows of one catalog or file to the unified schema, plus ``term`` and ``verdict``."""
    sources = present(folder, mission, columns)
    label_by_term = {
        r["term"]: r["label"]
        for r in table(folder, "label_terms")
        if r["mission"] == mission
    }
    mapped_rows = []
    for row in rows:
        raw = {
            target: row[names[0]] if names else None
            for target, names in sources.items()
        }
        term = None if raw["label"] is None else raw["label"].upper().strip()
        mapped_rows.append(
            {
                "mission": mission,
                "verdict": raw["label"],
                "term": term,
                "label": label_by_term.get(term),
            }
            | {
                n: "nan" if raw[n] is None else raw[n]
                for n in ("object_id", "source_id_raw")
            }
            | {name: number(raw[name]) for name in NUMERIC_TARGETS}
        )
    _, ppm_factor = infer_depth_unit(
        filter_finite(row["depth_ppm"] for row in mapped_rows)
    )
    bjd_offset = 2454833 if mission == "KEPLER" else 0
    for row in mapped_rows:
        row["depth_ppm"] = (
            None if row["depth_ppm"] is None else row["depth_ppm"] * ppm_factor
        )
        row["epoch_bjd"] = (
            None if row["epoch_bjd_raw"] is None else row["epoch_bjd_raw"] + bjd_offset
        )
    return mapped_rows


@cache
def mapped_catalog(folder, mission):
    rows = load_catalog(folder, mission)
    mapped_rows = map_rows(folder, mission, get_catalog_columns(folder, mission), rows)
    return [
        mapped | {"row_no": raw["row_no"]}
        for raw, mapped in zip(rows, mapped_rows, strict=True)
    ]


def group_by_object(folder):
    """Yield (key, rows in file order, labelled rows) for each object."""
    for mission in MISSIONS:
        for key, rows in group_rows_by(
            mapped_catalog(folder, mission), "mission", "object_id"
        ):
            yield key, rows, [row for row in rows if row["label"] is not None]


def get_first_labelled_rows(folder):
    return [labelled[0] for _, _, labelled in group_by_object(folder) if labelled]


def category(name):
    name = name.lower()

    def contains_any(keywords):
        return any(keyword in name for keyword in keywords.split())

    category_matches = {
        "uncertainty/limits (excluded for v1)": (
            set(name.split("_"))
            & set("err err1 err2 unc ulim llim sigma errp errm".split())
        ),
        "sky coordinates/astrometry": name.startswith(
            tuple("ra dec glat glon elon elat pmra pmdec par dist".split())
        ),
        "metadata/IDs/provenance": contains_any(
            "_id id_ name tic kic kepoi kepid url source facility "
            "ref bib disc fov sector camera ccd"
        ),
        "timestamps/metadata": contains_any("date jd time")
        and not contains_any("tran"),
        "label/vetting-only": contains_any("disposition tfopwg")
        or (contains_any("vet") and not contains_any("fpflag")),
        "redundant/alternate encoding": contains_any("depth tran ratror ratdor"),
    }
    return next(
        (
            category_name
            for category_name, matched in category_matches.items()
            if matched
        ),
        "other/unmapped for v1",
    )


def is_label_like_column(name):
    return "disposition" in name.lower() or "tfopwg" in name.lower()


def unify_catalogs(folder):
    return [
        select_fields(row, *UNIFIED_COLUMNS) for row in get_first_labelled_rows(folder)
    ]


def stream_unify_catalogs(folder):
    return [
        select_fields(row, *UNIFIED_COLUMNS, "row_no")
        for row in get_first_labelled_rows(folder)
    ]


def catalog_eda_report(folder):
    rows = unify_catalogs(folder)
    null_rates = {
        name: sum(row[name] is None for row in rows) / len(rows)
        for name in UNIFIED_COLUMNS
    }
    high_correlations = {}
    for a, b in combinations(UNIFIED_COLUMNS[3:], 2):
        r = pearson(
            [
                (row[a], row[b])
                for row in rows
                if is_finite(row[a]) and is_finite(row[b])
            ]
        )
        if r is not None and abs(r) >= 0.9:
            high_correlations[f"{a}/{b}"] = abs(r)
    usage = {}
    for mission in MISSIONS:
        sources = present(folder, mission, get_catalog_columns(folder, mission))
        usage[f"{mission}/label_only"] = len(sources.pop("label"))
        usage[f"{mission}/used"] = len(
            {names[0] for names in sources.values() if names}
        )
        usage[f"{mission}/aliases"] = sum(len(names[1:]) for names in sources.values())
        usage[f"{mission}/total"] = len(get_catalog_columns(folder, mission))

    def get_top_n(values, n):
        return dict(sorted(values.items(), key=lambda entry: (-entry[1], entry[0]))[:n])

    sections = {
        "mission": Counter(row["mission"] for row in rows),
        "class": Counter(str(row["label"]) for row in rows),
        "balance": Counter(f"{row['mission']}/{row['label']}" for row in rows),
        "missing": get_top_n(null_rates, 20),
        "correlated": get_top_n(high_correlations, 30),
        "correlated_total": {"all": len(high_correlations)},
        "usage": usage,
    }
    for section, items in sections.items():
        for item, value in items.items():
            yield {"section": section, "item": item, "value": value}


def dropped_columns_report(folder):
    for mission in MISSIONS:
        mapped_columns = {
            r["source_column"]
            for r in table(folder, "column_map")
            if r["mission"] == mission
        }
        categories = {
            name: category(name)
            for name in get_catalog_columns(folder, mission)
            if name not in mapped_columns
        }
        category_sizes = Counter(categories.values())
        for name, category_name in categories.items():
            yield dict(
                mission=mission,
                column_name=name,
                category=category_name,
                category_size=category_sizes[category_name],
            )


def feature_rationale_report(folder):
    conversion_notes = {
        "fraction": "fraction → ppm (×1,000,000)",
        "percent": "percent → ppm (×10,000)",
    }
    for mission in MISSIONS:
        sources = present(folder, mission, get_catalog_columns(folder, mission))
        for spec in table(folder, "feature_specs"):
            is_label = spec["target"] == "label"
            names, note = [] if is_label else sources[spec["target"]], None
            if spec["target"] == "depth_ppm" and names:
                unit, _ = infer_depth_unit(
                    filter_finite(
                        number(r[names[0]]) for r in load_catalog(folder, mission)
                    )
                )
                note = conversion_notes.get(unit, "depth already in ppm")
            yield select_fields(spec, "target", "meaning", "reason") | {
                "mission": mission,
                "source_column": names[0] if names else None,
                "aliases": ", ".join(sorted(names[1:])) or None,
                "label_sources": (
                    ", ".join(sorted(sources["label"])) if is_label else None
                ),
                "transform": note,
            }


def numeric_coercion_audit(folder):
    for mission in MISSIONS:
        sources = present(folder, mission, get_catalog_columns(folder, mission))
        for target in (name for name in NUMERIC_TARGETS if sources[name]):
            cells = [row[sources[target][0]] for row in load_catalog(folder, mission)]
            finite_values = filter_finite(map(number, cells))
            rejected_counts = Counter(
                cell for cell in cells if cell is not None and number(cell) is None
            )
            yield {
                "mission": mission,
                "target": target,
                "source_column": sources[target][0],
                "null_cells": cells.count(None),
                "finite_cells": len(finite_values),
                "infinite_cells": sum(math.isinf(number(cell) or 0) for cell in cells),
                "rejected_cells": rejected_counts.total(),
                "min_value": min(finite_values, default=None),
                "max_value": max(finite_values, default=None),
                "top_rejected": min(
                    rejected_counts,
                    key=lambda text: (-rejected_counts[text], text),
                    default=None,
                ),
            }


def disposition_label_audit(folder):
    for mission in MISSIONS:
        rows = mapped_catalog(folder, mission)
        for key, group in group_rows_by(rows, "mission", "term", "label"):
            spellings = {row["verdict"] for row in group} - {None}
            yield key | dict(
                n_rows=len(group),
                spellings=len(spellings),
                share=len(group) / len(rows),
            )


def duplicate_object_audit(folder):
    for key, _, labelled in group_by_object(folder):
        if len(labelled) > 1:
            first_row, *duplicates = labelled
            yield key | {
                "labelled_rows": len(labelled),
                "kept_row_no": first_row["row_no"],
                "kept_label": first_row["label"],
                "overruled_rows": sum(
                    row["label"] != first_row["label"] for row in duplicates
                ),
                "lost_features": sum(
                    first_row[name] is None
                    and any(row[name] is not None for row in duplicates)
                    for name in FEATURES
                ),
            }


def unify_row_funnel(folder):
    for mission in MISSIONS:
        object_groups = [
            (rows, labelled)
            for key, rows, labelled in group_by_object(folder)
            if key["mission"] == mission
        ]
        retained_labels = [
            labelled[0]["label"] for _, labelled in object_groups if labelled
        ]
        yield {
            "mission": mission,
            "rows_read": len(load_catalog(folder, mission)),
            "unlabelled": sum(
                len(rows) - len(labelled) for rows, labelled in object_groups
            ),
            "repeated": sum(len(labelled[1:]) for _, labelled in object_groups),
            "kept_positive": retained_labels.count(1),
            "kept_negative": retained_labels.count(0),
            "objects_lost": len(object_groups) - len(retained_labels),
        }


def _iter_raw_columns(folder):
    for mission in MISSIONS:
        rows = load_catalog(folder, mission)
        for name in get_catalog_columns(folder, mission):
            yield mission, name, [row[name] for row in rows]


def sparse_source_columns(folder):
    for mission, name, cells in _iter_raw_columns(folder):
        non_blank_cells = [
            cell for cell in cells if (cell or "").strip(ASCII_WHITESPACE)
        ]
        blank_count = len(cells) - len(non_blank_cells)
        yield {
            "mission": mission,
            "column_name": name,
            "blank_cells": blank_count,
            "blank_share": blank_count / len(cells),
            "too_sparse": blank_count / len(cells) > 0.95,
            "single_valued": len(set(non_blank_cells)) == 1,
        }


def label_leakage_scan(folder):
    for mission, name, cells in _iter_raw_columns(folder):
        pairs = [
            (number(cell), row["label"])
            for cell, row in zip(cells, mapped_catalog(folder, mission), strict=True)
            if row["label"] is not None and is_finite(number(cell))
        ]
        yield {
            "mission": mission,
            "column_name": name,
            "name_hit": is_label_like_column(name),
            "n_pairs": len(pairs),
            "correlation": pearson(pairs),
            "suspect": is_label_like_column(name) or abs(pearson(pairs) or 0) >= 0.9,
        }


def approx_distinct_objects(folder):
    for mission, name, cells in _iter_raw_columns(folder):
        if present(folder, mission, [name])["object_id"]:
            exact = len(set(cells) - {None})
            yield {
                "mission": mission,
                "source_column": name,
                "n_filled": len(cells) - cells.count(None),
                "n_distinct": lambda n, exact=exact: abs(n - exact)
                <= max(2, 0.05 * exact),
            }
