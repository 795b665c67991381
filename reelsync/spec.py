"""Fixed vocabulary of the film catalogue and its sync.

These values must equal those of the catalogue the documents are read from and the
state the original loader saved.
"""

import datetime as _dt

# Credit roles a document knows, matched exactly and case-sensitively; other roles are ignored.
ROLES = ("actor", "writer", "director")

# Without any saved state the first load reads films modified strictly after this instant.
INITIAL_FLOOR = _dt.datetime(2021, 6, 15, tzinfo=_dt.timezone.utc)

# Keys of the saved sync state and the source table each one tracks.
STATE_KEYS = {
    "last_modif_films": "filmwork",
    "last_modif_pers": "person",
    "last_modif_genre": "genre",
}
SOURCES = ("filmwork", "person", "genre")
SOURCE_STATE_KEY = {source: key for key, source in STATE_KEYS.items()}

# Saved state texts that mean "no watermark".
NO_WATERMARK_MARKERS = ("", "False", "None")

# Bulk envelope of a document action.
INDEX_NAME = "movies"
DOC_TYPE = "_doc"

# Rows per keyset page of the paged extract.
PAGE_SIZE = 100

# Scheduled sync interval.
SYNC_INTERVAL = _dt.timedelta(minutes=15)
