"""Result tables maintained incrementally with Structured Streaming.

Source rows can arrive days late and out of order, so no stream uses a watermark and late data is
never dropped. A stopped stream resumes from its checkpoint.
"""
