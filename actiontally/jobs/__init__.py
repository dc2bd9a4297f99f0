"""Batch jobs that write data: publishing, archive loading and store maintenance."""
