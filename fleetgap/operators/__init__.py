"""DataFrame-to-DataFrame operators: joins, aggregates, windows, profiles.

* ``sightings``: reliable reports, distinct addresses and airframes, per-operator feed quality
* ``coverage``: registry against feed (unseen, seen, coverage, identification, match rates)
* ``fleet``: flight history, latest operators and the unseen airline fleet
* ``reports``: ranked counts, top-k choices, airline positions, tiers, plane labels
* ``catalog``: catalog lookups and the catalog chart data
* ``columns``: column-deriving steps over whole frames
* ``quality``: registry, feed and flight-history profiles
* ``snapshots``: raw feed responses, flattening and consistency checks
* ``approx``: sketch estimates and a hash-sampled match rate
* ``components``: connected components of links between nodes
* ``identity``: airframe identity groups
"""
