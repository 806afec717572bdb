"""The example request that the search jobs answer when given no other."""

# Two prolific people and two common genres.
EXAMPLE_NAMES = "Taren Tovber, Lodraka Havnor"
EXAMPLE_GENRES = "Drama, Romance"
EXAMPLE_K = 10
EXAMPLE_GENRE = "Drama"
EXAMPLE_CAP = 200
