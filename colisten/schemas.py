"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# Flat tables as lines of text fields: column names in CSV order.
PLAYLIST_FIELDS = ["pid", "playlist_name", "num_followers"]
TRACK_FIELDS = ["track_uri", "track_name", "duration_ms", "artist_uri", "album_uri", "album_name"]
ARTIST_FIELDS = ["artist_uri", "artist_name"]
ENTRY_FIELDS = ["pid", "track_uri", "pos"]

# Integer columns of each flat table, checked by the row rules.
PLAYLIST_INTS = ["num_followers"]
TRACK_INTS = ["duration_ms"]
ENTRY_INTS = ["pos"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-string schema used to scan a headerless CSV table field by field."""
    return T.StructType([T.StructField(c, S) for c in columns])


# Typed clean tables.
PLAYLISTS = T.StructType([T.StructField("pid", S), T.StructField("playlist_name", S),
                          T.StructField("num_followers", I)])
TRACKS = T.StructType([T.StructField("track_uri", S), T.StructField("track_name", S),
                       T.StructField("duration_ms", I), T.StructField("artist_uri", S),
                       T.StructField("album_uri", S), T.StructField("album_name", S)])
ARTISTS = T.StructType([T.StructField("artist_uri", S), T.StructField("artist_name", S)])
ENTRIES = T.StructType([T.StructField("pid", S), T.StructField("track_uri", S),
                        T.StructField("pos", I)])

# One track element of the nested export, as read from a slice file.
SLICE_TRACK = T.StructType([
    T.StructField("pos", I),
    T.StructField("track_uri", S),
    T.StructField("track_name", S),
    T.StructField("duration_ms", I),
    T.StructField("artist_uri", S),
    T.StructField("artist_name", S),
    T.StructField("album_uri", S),
    T.StructField("album_name", S),
])

SLICE_PLAYLIST = T.StructType([
    T.StructField("pid", L),
    T.StructField("name", S),
    T.StructField("collaborative", S),
    T.StructField("modified_at", L),
    T.StructField("num_edits", I),
    T.StructField("num_followers", I),
    T.StructField("description", S),
    T.StructField("tracks", T.ArrayType(SLICE_TRACK)),
])

# A slice file: one JSON object holding an info block and the playlists.
SLICE_FILE = T.StructType([
    T.StructField("info", T.MapType(S, S)),
    T.StructField("playlists", T.ArrayType(SLICE_PLAYLIST)),
])

# The seven track fields carried after reading, in output order.
READ_TRACK = T.StructType([
    T.StructField("track_uri", S),
    T.StructField("track_name", S),
    T.StructField("duration_ms", I),
    T.StructField("artist_uri", S),
    T.StructField("artist_name", S),
    T.StructField("album_uri", S),
    T.StructField("album_name", S),
])

# The fields of one event-log JSON line that the log reports use.  Names
# hold spaces exactly as the event logger writes them.
EVENT_LINE = T.StructType([
    T.StructField("Event", S),
    T.StructField("Job ID", L),
    T.StructField("Submission Time", L),
    T.StructField("Completion Time", L),
    T.StructField("Stage ID", L),
    T.StructField("Task End Reason", T.StructType([T.StructField("Reason", S)])),
    T.StructField("Task Info", T.StructType([
        T.StructField("Task ID", L),
        T.StructField("Launch Time", L),
        T.StructField("Finish Time", L),
    ])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Shuffle Write Metrics", T.StructType([
            T.StructField("Shuffle Bytes Written", L),
        ])),
    ])),
])

# Output of the union form of the four library tables.
LIBRARY_ROWS = T.StructType([T.StructField("table_name", S)]
                            + [T.StructField(f"f{i}", S) for i in range(1, 7)])
