"""Writers: headerless CSV tables, rolling text files and key-value upserts."""
