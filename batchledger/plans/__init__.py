"""Plans: shared intermediate views, the three scheduled jobs and one entry
function per query."""
