"""End-to-end jobs: one-delivery imports, replays, the inbox run and the
reports built on top of them."""
