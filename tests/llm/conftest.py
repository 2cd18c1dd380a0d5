"""Configure Hypothesis to run deterministically and without a per-example deadline."""

from hypothesis import settings

settings.register_profile("corpus", deadline=None, derandomize=True, database=None)
settings.load_profile("corpus")
