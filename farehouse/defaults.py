"""Default business parameters. Jobs take each of them as an argument."""

# Pickups before this year have invalid timestamps caused by faulty meter clocks.
FIRST_PLAUSIBLE_YEAR = 2020

# The year of trips used for tip model training and scoring.
TARGET_YEAR = 2023

# Months of the target year from this one on are held out of training.
FIRST_HOLDOUT_MONTH = 11

# Sample sizes for training or scoring and for previews, and the random seed for all sampling.
SAMPLE_ROWS = 500_000
PREVIEW_ROWS = 1_000
SEED = 42

# The version of the provided tip model that is currently in use.
ACTIVE_MODEL_VERSION = 2
