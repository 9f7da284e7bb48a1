"""Names shared by every job: the missions, the features and the unified columns."""

MISSIONS = ("KEPLER", "K2", "TESS")

FLAGS = ("fpflag_nt", "fpflag_ss", "fpflag_co", "fpflag_ec")

FEATURES = (
    "period_d",
    "dur_h",
    "depth_ppm",
    "impact",
    "ror",
    "prad_re",
    "a_au",
    "a_over_rstar",
    "insol_earth",
    "teq_k",
    "teff_k",
    "logg_cgs",
    "radius_rsun",
    "mass_msun",
    "feh_dex",
    "mes",
    "snr",
    *FLAGS,
)

OBJECT_KEY = ("mission", "object_id")
ID_TARGETS = ("object_id", "source_id_raw")
NUMERIC_TARGETS = (*FEATURES, "epoch_bjd_raw")

# The unified columns that are mapped from a source column; the other two are derived.
SOURCED_TARGETS = (*ID_TARGETS, "label", *NUMERIC_TARGETS)
UNIFIED_COLUMNS = ("mission", *SOURCED_TARGETS, "epoch_bjd")

RUN_KEY = ("study_id", "model_name")

DEFAULT_MODEL = "stacking"
DEFAULT_SEED = 42
