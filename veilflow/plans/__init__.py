"""Batch jobs that move and maintain records: publish, upload, load, backfill, erase and replicate."""
