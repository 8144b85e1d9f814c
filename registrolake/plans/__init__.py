"""The layer transforms, the stored runs, the reports and the runnable jobs."""
