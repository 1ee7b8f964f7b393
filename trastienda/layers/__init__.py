"""The medallion layers: audited Bronze, clean Silver and the Gold star schema."""
