"""Default settings for the public archive's three catalogs, for users without settings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.schema import FEATURES, FLAGS, UNIFIED_COLUMNS
from starsieve.sources.tables import SCHEMAS
from starsieve.workspace import create_local_df

# The archive's ID and disposition columns per mission, in priority order.
_ID_COLUMNS = {
    "KEPLER": ["kepid", "kepoi_name", "kepler_name"],
    "K2": ["pl_name", "hostname"],
    "TESS": ["toi", "tid"],
}
_DISPOSITION_COLUMNS = {
    "KEPLER": ["koi_disposition", "koi_pdisposition"],
    "K2": ["disposition"],
    "TESS": ["tfopwg_disp"],
}

# The archive's measurement columns for KEPLER, K2 and TESS, each in priority order.
_MEASUREMENT_COLUMNS = {
    "period_d": (["koi_period"], ["pl_orbper"], ["pl_orbper"]),
    "dur_h": (
        ["koi_duration"],
        ["pl_trandur", "pl_trandurh"],
        ["pl_trandurh", "pl_trandur"],
    ),
    "depth_ppm": (["koi_depth"], ["pl_trandep"], ["pl_trandep"]),
    "impact": (["koi_impact"], ["pl_imppar"], ["pl_imppar"]),
    "ror": (["koi_ror"], ["pl_ratror"], ["pl_ratror", "pl_ratdor"]),
    "prad_re": (["koi_prad"], ["pl_rade"], ["pl_rade"]),
    "a_au": (["koi_sma"], ["pl_orbsmax"], ["pl_orbsmax"]),
    "a_over_rstar": (["koi_dor"], ["pl_ratdor"], ["pl_ratdor"]),
    "insol_earth": (["koi_insol"], ["pl_insol"], ["pl_insol"]),
    "teq_k": (["koi_teq"], ["pl_eqt"], ["pl_eqt"]),
    "teff_k": (["koi_steff"], ["st_teff"], ["st_teff"]),
    "logg_cgs": (["koi_slogg"], ["st_logg"], ["st_logg"]),
    "radius_rsun": (["koi_srad"], ["st_rad"], ["st_rad"]),
    "mass_msun": (["koi_smass"], ["st_mass"], ["st_mass"]),
    "feh_dex": (["koi_smet"], ["st_met"], ["st_met"]),
    "mes": (["koi_max_mult_ev"], ["mes"], ["mes"]),
    "snr": (["koi_model_snr"], ["snr"], ["snr"]),
    **{flag: ([f"koi_{flag}"], [flag], [flag]) for flag in FLAGS},
    "epoch_bjd_raw": (["koi_time0bk"], ["pl_tranmid"], ["pl_tranmid"]),
}

# Each mission's disposition terms, by label.
_DISPOSITION_TERMS = {
    "KEPLER": {
        1: ["CONFIRMED", "CANDIDATE", "KOI", "PC"],
        0: ["FALSE POSITIVE", "FP", "REFUTED"],
    },
    "K2": {
        1: ["CONFIRMED", "CANDIDATE", "PC", "KP", "KNOWN PLANET"],
        0: ["FALSE POSITIVE", "FP", "REFUTED", "FA", "FALSE ALARM"],
    },
    "TESS": {
        1: ["CP", "KP", "PC", "CONFIRMED", "CANDIDATE", "KNOWN PLANET"],
        0: ["FP", "FA", "FALSE POSITIVE", "FALSE ALARM", "REFUTED"],
    },
}

# Each unified column's unit, description and rationale for inclusion.
_COLUMN_DOCS = {
    "mission": (
        "",
        "Mission that listed the object",
        "Quality can be judged per mission",
    ),
    "object_id": ("", "The object's name in its mission", "Identifies the row"),
    "source_id_raw": ("", "The id as it was delivered", "Leads back to the catalog"),
    "label": ("", "1 for a planet or candidate, else 0", "It is what the models learn"),
    "period_d": ("days", "Time between dips", "Close binaries crowd at short periods"),
    "dur_h": ("hours", "Length of a dip", "Must fit the period and the star"),
    "depth_ppm": ("ppm", "Light lost in a dip", "Stars block more light than planets"),
    "impact": (
        "",
        "How far off centre the object crosses",
        "Grazing binaries look like planets",
    ),
    "ror": (
        "",
        "Object radius over star radius",
        "Gives a size without knowing the star",
    ),
    "prad_re": ("Earth radii", "Object radius", "Planets have a largest size"),
    "a_au": ("AU", "Size of the orbit", "Sets how likely a dip is"),
    "a_over_rstar": ("", "Orbit size in star radii", "Must fit the length of the dip"),
    "insol_earth": (
        "Earth flux",
        "Light that the object receives",
        "Extremes are seldom planets",
    ),
    "teq_k": ("K", "Object temperature", "Extremes are seldom planets"),
    "teff_k": ("K", "Star temperature", "Hot stars give more false signals"),
    "logg_cgs": ("log cm/s2", "Star surface gravity", "Tells dwarfs from giants"),
    "radius_rsun": ("Sun radii", "Star radius", "Turns a depth into a size"),
    "mass_msun": ("Sun masses", "Star mass", "Turns a period into an orbit"),
    "feh_dex": ("dex", "Star metal content", "Giant planets favour metal-rich stars"),
    "mes": ("", "Strength of all dips together", "Weak detections are often noise"),
    "snr": ("", "Signal over noise of the fit", "Weak detections are often noise"),
    "fpflag_nt": ("", "The dip has the wrong shape", "Points to an artefact"),
    "fpflag_ss": ("", "There is a second, shallower dip", "Points to a binary"),
    "fpflag_co": (
        "",
        "The light's centre moves in the dip",
        "Points to a neighbouring star",
    ),
    "fpflag_ec": ("", "The timing matches another object's", "Points to stray light"),
    "epoch_bjd_raw": (
        "days",
        "Time of a dip as delivered",
        "Leads back to the catalog",
    ),
    "epoch_bjd": (
        "days",
        "Time of a dip as a barycentric Julian date",
        "Needed to observe again",
    ),
}

# The features that the scoring service declares as required.
_REQUIRED_FEATURES = (
    "period_d",
    "depth_ppm",
    "prad_re",
    "insol_earth",
    "teq_k",
    "teff_k",
    "radius_rsun",
    "snr",
)

# Per feature: the form's min and max, the point-score rule's min and max, and the points awarded.
_BOUNDS = {
    "period_d": (0.1, 1000, 0.5, 1000, 1),
    "dur_h": (0.5, 24, 0.5, 24, 1),
    "depth_ppm": (1, 100_000, 100, 50_000, 1),
    "impact": (0, 1, 0, 1, 1),
    "ror": (0.001, 0.5, 0.001, 0.5, 1),
    "prad_re": (0.1, 50, 0.1, 20, 1),
    "a_au": (0.001, 10, 0.001, 10, 1),
    "a_over_rstar": (1, 1000, 1, 1000, 1),
    "insol_earth": (0.1, 10_000, 0.1, 10_000, 1),
    "teq_k": (100, 3000, 100, 3000, 1),
    "teff_k": (2000, 10_000, 2000, 10_000, 1),
    "logg_cgs": (3, 5, 3, 5, 1),
    "radius_rsun": (0.1, 10, 0.1, 10, 1),
    "mass_msun": (0.1, 5, 0.1, 5, 1),
    "feh_dex": (-2, 1, -2, 1, 1),
    "mes": (1, 1000, 7.1, None, 2),
    "snr": (1, 1000, 5, None, 1),
    **dict.fromkeys(FLAGS, (0, 1, None, None, 0)),
}
_NO_BOUNDS = (None, None, None, None, 0)


def _column_map() -> list[tuple]:
    rows = []
    for index, mission in enumerate(_ID_COLUMNS):
        sources_by_target = {
            "object_id": _ID_COLUMNS[mission],
            "source_id_raw": _ID_COLUMNS[mission],
            "label": _DISPOSITION_COLUMNS[mission],
            **{
                target: columns[index]
                for target, columns in _MEASUREMENT_COLUMNS.items()
            },
        }
        for target, source_cols in sources_by_target.items():
            rows += [(mission, target, *source) for source in enumerate(source_cols, 1)]
    return rows


def _build_label_term_rows() -> list[tuple]:
    return [
        (mission, term, label)
        for mission, by_label in _DISPOSITION_TERMS.items()
        for label, terms in by_label.items()
        for term in terms
    ]


def _build_feature_spec_rows() -> list[tuple]:
    kinds = dict.fromkeys(FEATURES, "feature")
    kinds |= {"label": "label", "epoch_bjd_raw": "epoch", "epoch_bjd": "epoch"}
    return [
        (
            name,
            ordinal,
            kinds.get(name, "text"),
            *_COLUMN_DOCS[name],
            name in _REQUIRED_FEATURES,
        )
        + _BOUNDS.get(name, _NO_BOUNDS)
        for ordinal, name in enumerate(UNIFIED_COLUMNS, 1)
    ]


def build_settings_tables(spark: SparkSession) -> dict[str, DataFrame]:
    rows_by_table = {
        "column_map": _column_map(),
        "label_terms": _build_label_term_rows(),
        "feature_specs": _build_feature_spec_rows(),
    }
    return {
        name: create_local_df(spark, rows_by_table[name], SCHEMAS[name])
        for name in rows_by_table
    }
