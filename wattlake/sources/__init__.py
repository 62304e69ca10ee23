"""Readers and writers: raw landing feeds, the partitioned lake, exports."""
