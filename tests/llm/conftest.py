from hypothesis import settings

# Disable deadlines: import overhead in the first example and concurrent Spark work make timings unreliable.
settings.register_profile("untimed", deadline=None, derandomize=True)
settings.load_profile("untimed")
