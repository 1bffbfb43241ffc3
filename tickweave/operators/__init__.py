"""DataFrame-to-DataFrame operators on frames, records, ticks, bars, series and labels."""
