"""Slice files of the hand-made library, written as the export writes them."""

from __future__ import annotations

import json
import os

from fixtures import ARTISTS, PLAYLISTS, TRACKS

ARTIST_NAMES = dict(ARTISTS)


def track_element(uri: str, pos: int) -> dict:
    t = next(t for t in TRACKS if t[0] == uri)
    return {"pos": pos, "track_uri": t[0], "track_name": t[1], "duration_ms": int(t[2]),
            "artist_uri": t[3], "artist_name": ARTIST_NAMES[t[3]], "album_uri": t[4],
            "album_name": t[5]}


def playlist_doc(pid: str, name: str, followers: str, tracks: list[str]) -> dict:
    return {"pid": int(pid), "name": name, "collaborative": "false", "modified_at": 1500000000,
            "num_edits": 1, "num_followers": int(followers), "description": None,
            "tracks": [track_element(t, i) for i, t in enumerate(tracks)]}


def write_slice(folder: str, name: str, playlists=PLAYLISTS, edit=None) -> str:
    doc = {"info": {"slice": name}, "playlists": [playlist_doc(*p) for p in playlists]}
    if edit:
        edit(doc)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    return path
