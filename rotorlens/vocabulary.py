"""Constants shared by tables, models and reports."""

# Frame features in column order. Requests, uploads and saved trees reference them by index.
FEATURES = (
    "mean",
    "std",
    "max",
    "min",
    "median",
    "rms",
    "kurtosis",
    "skewness",
    "p25",
    "p75",
    "iqr",
    "energy",
    "power",
    "spectral_mean",
    "spectral_std",
    "spectral_max",
    "temporal_mean",
    "temporal_std",
    "temporal_max",
)

# Features that are independent of sample order, so they also apply to a whole recording.
AMPLITUDE_FEATURES = FEATURES[:13]

# Features reported together as the frequency-domain group.
FREQUENCY_FEATURES = (
    "spectral_mean",
    "spectral_std",
    "spectral_max",
    "energy",
    "power",
)

# Bearing conditions, in the order used by every probability vector.
CLASSES = ("Ball", "Inner_Race", "Normal", "Outer_Race")
HEALTHY_CLASS = "Normal"
UNKNOWN_CLASS = "Unknown"

LABEL_COLUMNS = ("label", "label_original")

# Classifiers in training order, which also breaks ties between equally accurate models.
MODEL_KINDS = ("logistic_regression", "random_forest", "boosted_trees", "svm")

SEED = 42
