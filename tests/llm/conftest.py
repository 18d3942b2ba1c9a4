from hypothesis import settings

# Disable deadlines, since a test's first example also has to load libraries and vocabularies.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
