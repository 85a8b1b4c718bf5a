"""Identity resolution: find, link and merge records that refer to the same person."""
