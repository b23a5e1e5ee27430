{{staged_trips}}
